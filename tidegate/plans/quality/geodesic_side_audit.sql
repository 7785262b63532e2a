-- The flat distance against the angle to the plane of the gate's great circle.
-- uses: clean_reports
WITH poles AS (
    SELECT gate, array_cross_product(
        array_value(cos(p) * cos(q), cos(p) * sin(q), sin(p)),
        array_value(cos(r) * cos(s), cos(r) * sin(s), sin(r)))::DOUBLE[] AS pole
    FROM (SELECT gate, radians(start_lat) AS p, radians(start_lon) AS q, radians(end_lat) AS r, radians(end_lon) AS s
          FROM gates))
SELECT gate, count(*) AS reports, count(*) FILTER (d * arc < 0 AND least(abs(d), abs(arc)) > 0.0001) AS side_conflicts,
       max(abs(d - arc)) AS max_error_nm, avg(abs(d - arc)) AS mean_error_nm
FROM (SELECT gate, d, 60 * degrees(asin(list_cosine_similarity(pole, place))) AS arc
      FROM clean_reports JOIN poles USING (gate))
GROUP BY ALL
