-- Punctual reports cut at gaps of more than four hours.
-- uses: punctual_reports
SELECT gate, mmsi, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS reports
FROM (SELECT *, count(*) FILTER (gap > 4 * 3600) OVER (PARTITION BY gate, mmsi ORDER BY t) AS visit
      FROM (SELECT *, t - lag(t) OVER (PARTITION BY gate, mmsi ORDER BY t) AS gap FROM punctual_reports))
GROUP BY gate, mmsi, visit
