-- Each clean report with the one before it in its track, whose columns end in 0.
-- uses: clean_reports
SELECT *, lag(observed_at) OVER track AS at0, lag(t) OVER track AS t0, lag(d) OVER track AS d0,
       lag(latitude) OVER track AS lat0, lag(longitude) OVER track AS lon0, lag(sog) OVER track AS sog0
FROM clean_reports
WINDOW track AS (PARTITION BY gate, mmsi ORDER BY t)
