-- Mean velocity per day and cell of a sixteenth of a degree.
-- uses: clean_reports
SELECT event_date, floor(latitude * 16)::BIGINT AS cell_y, floor(longitude * 16)::BIGINT AS cell_x,
       count(*) AS reports, count(DISTINCT mmsi) AS vessels,
       round(avg(sog * sin(radians(cog))), 6) + 0 AS east_knots,
       round(avg(sog * cos(radians(cog))), 6) + 0 AS north_knots
FROM clean_reports WHERE sog >= 1 AND cog IS NOT NULL GROUP BY ALL
