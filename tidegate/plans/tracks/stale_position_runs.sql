-- Runs of one position with three or more reports under way.
-- uses: clean_steps
SELECT gate, mmsi, min(observed_at) AS started_at, max(observed_at) AS ended_at, latitude, longitude,
       count(*) AS reports
FROM (SELECT *, count(*) FILTER (latitude <> lat0 OR longitude <> lon0) OVER (PARTITION BY gate, mmsi ORDER BY t) AS run
      FROM clean_steps)
GROUP BY gate, mmsi, run, latitude, longitude HAVING count(*) FILTER (sog >= 3) >= 3
