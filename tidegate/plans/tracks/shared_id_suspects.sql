-- Each id's moves across all gates, and those that no ship could make.
-- uses: clean_reports, crossing_events
SELECT mmsi, count(jump) AS moves, count(*) FILTER (jump) AS impossible_moves,
       impossible_moves >= 5 AND impossible_moves * 5 >= moves AS suspect,
       (SELECT count(*) FROM crossing_events e WHERE e.mmsi = m.mmsi) AS crossings
FROM (SELECT mmsi, 120 * degrees(asin(list_distance(place, lag(place) OVER history) / 2))
                   > 1 + 50 * (t - lag(t) OVER history) / 3600 AS jump
      FROM clean_reports WINDOW history AS (PARTITION BY mmsi ORDER BY t, gate)) m
GROUP BY mmsi HAVING moves > 0
