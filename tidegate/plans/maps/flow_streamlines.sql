-- Twelve steps of ten minutes from the centre of every cell.
-- uses: flow_field_grid
WITH RECURSIVE line(event_date, seed_y, seed_x, step, latitude, longitude) AS (
    SELECT event_date, cell_y, cell_x, 0, (cell_y + 0.5::DOUBLE) / 16, (cell_x + 0.5::DOUBLE) / 16 FROM flow_field_grid
    UNION ALL
    SELECT line.event_date, seed_y, seed_x, step + 1, latitude + north_knots / 360,
           longitude + east_knots / (360 * cos(radians(latitude)))
    FROM line JOIN flow_field_grid f
        ON f.event_date = line.event_date AND cell_y = floor(latitude * 16) AND cell_x = floor(longitude * 16)
    WHERE step < 12)
SELECT * FROM line
