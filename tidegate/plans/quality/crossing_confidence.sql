-- Crossings by the grade of the pair of reports behind them.
-- uses: side_changes
SELECT gate, event_date, count(*) FILTER (grade = 1) AS bad_position, count(*) FILTER (grade = 2) AS too_fast,
       count(*) FILTER (grade = 3) AS long_gap, count(*) FILTER (grade = 4) AS confident,
       confident / count(*) AS confident_share
FROM (SELECT *, 120 * degrees(asin(sqrt(least(1, abs(sin(radians(latitude - lat0) / 2) ** 2
                     + cos(radians(lat0)) * cos(radians(latitude))
                     * sin(radians(longitude - lon0) / 2) ** 2))))) AS nm,
             CASE WHEN greatest(abs(lat0), abs(latitude)) > 90 OR greatest(abs(lon0), abs(longitude)) > 180 THEN 1
                  WHEN t = t0 OR nm > 50 * (t - t0) / 3600 THEN 2
                  WHEN t - t0 > 3600 THEN 3
                  ELSE 4 END AS grade
      FROM side_changes)
GROUP BY gate, event_date
