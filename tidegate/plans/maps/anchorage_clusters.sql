-- Busy cells, grouped by the least cell that each can reach.
-- uses: clean_reports
WITH RECURSIVE still AS (
    SELECT *, floor(latitude * 64)::BIGINT AS y, floor(longitude * 64)::BIGINT AS x FROM clean_reports WHERE sog < 1),
busy AS (SELECT y, x FROM still GROUP BY ALL HAVING count(DISTINCT mmsi) >= 2),
reach(y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM busy
    UNION
    SELECT r.y, r.x, b.y, b.x FROM reach r JOIN busy b ON abs(b.y - to_y) <= 1 AND abs(b.x - to_x) <= 1)
SELECT root[1] AS cell_y, root[2] AS cell_x, count(DISTINCT (y, x)) AS cells, count(*) AS reports,
       count(DISTINCT mmsi) AS vessels, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM still JOIN (SELECT y, x, min([to_y, to_x]) AS root FROM reach GROUP BY ALL) USING (y, x)
GROUP BY root
