-- Traffic per cell at zooms 0 to 6.
-- uses: clean_reports
SELECT zoom, floor(latitude * 2 ** zoom)::BIGINT AS cell_y, floor(longitude * 2 ** zoom)::BIGINT AS cell_x,
       count(*) AS reports, count(DISTINCT mmsi) AS vessels, count(DISTINCT (mmsi, event_date)) AS vessel_days
FROM (SELECT *, unnest(range(7))::INT AS zoom FROM clean_reports) GROUP BY ALL
