-- Each report beside the one before it.
-- uses: located_reports
SELECT gate, mmsi, observed_at, d AS distance_nm, lag(d) OVER track AS previous_distance_nm,
       floor(t - lag(t) OVER track)::BIGINT AS gap_seconds
FROM located_reports
WINDOW track AS (PARTITION BY gate, mmsi ORDER BY t, latitude, longitude)
