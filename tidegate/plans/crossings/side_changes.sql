-- The raw reports that complete a crossing, with the earlier report's time and position.
-- uses: located_reports
SELECT *, lag(t) OVER track AS t0, lag(latitude) OVER track AS lat0, lag(longitude) OVER track AS lon0
FROM located_reports
WINDOW track AS (PARTITION BY gate, mmsi ORDER BY t, latitude, longitude, vessel_class, capacity_dwt)
QUALIFY sign(d) * sign(lag(d) OVER track) < 0
