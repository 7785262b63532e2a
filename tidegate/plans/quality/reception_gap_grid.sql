-- Intervals and gaps of moving vessels, by the cell of the report that opens them.
-- uses: clean_steps
SELECT floor(lat0 * 16)::BIGINT AS cell_y, floor(lon0 * 16)::BIGINT AS cell_x,
       count(*) AS intervals, count(*) FILTER (t - t0 > 1800) AS gaps, count(DISTINCT mmsi) AS vessels,
       count(DISTINCT mmsi) FILTER (t - t0 > 1800) AS vessels_with_gaps, avg((t - t0 > 1800)::INT) AS gap_share
FROM clean_steps WHERE t - t0 <= 4 * 3600 AND sog0 >= 3 GROUP BY 1, 2
