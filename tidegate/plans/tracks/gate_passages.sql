-- Tracks cut at gaps of more than four hours.
-- uses: clean_steps
SELECT gate, mmsi, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS reports,
       min(abs(d)) AS closest_nm,
       if(sign(arg_min(d, t)) * sign(arg_max(d, t)) < 0, arg_max(side, t), 'no_transit') AS outcome
FROM (SELECT *, count(*) FILTER (t - t0 > 4 * 3600) OVER (PARTITION BY gate, mmsi ORDER BY t) AS passage
      FROM clean_steps)
GROUP BY gate, mmsi, passage
