-- Runs of reports near the line that last half an hour.
-- uses: clean_steps
SELECT gate, mmsi, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS reports,
       count(*) FILTER (continues AND sign(d) * sign(d0) < 0) AS side_changes
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY gate, mmsi ORDER BY t) AS episode
      FROM (SELECT *, abs(d0) <= 0.25 AND t - t0 <= 7200 AS continues FROM clean_steps WHERE abs(d) <= 0.25))
GROUP BY gate, mmsi, episode HAVING max(t) - min(t) >= 1800
