-- Runs of an hour or more within the nearest port's circle.
-- uses: clean_reports
WITH nearest AS (
    SELECT gate, mmsi, t, first(port_id ORDER BY nm, port_id) AS port_id
    FROM (SELECT gate, mmsi, t, port_id, radius_nm,
                 120 * degrees(asin(sqrt(least(1, abs(sin(radians(r.latitude - p.latitude) / 2) ** 2
                     + cos(radians(p.latitude)) * cos(radians(r.latitude))
                     * sin(radians(r.longitude - p.longitude) / 2) ** 2))))) AS nm
          FROM clean_reports r JOIN ports p ON abs(r.latitude - p.latitude) <= radius_nm / 59)
    WHERE nm <= radius_nm GROUP BY ALL),
steps AS (
    SELECT *, port_id = lag(port_id) OVER history AND t - lag(t) OVER history <= 4 * 3600 AS stays
    FROM clean_reports LEFT JOIN nearest USING (gate, mmsi, t)
    WINDOW history AS (PARTITION BY mmsi ORDER BY t, gate))
SELECT mmsi, min(observed_at) AS arrived_at, max(observed_at) AS departed_at, port_id, count(*) AS reports
FROM (SELECT *, count(*) FILTER (stays IS NOT TRUE) OVER (PARTITION BY mmsi ORDER BY t, gate) AS stay FROM steps)
WHERE port_id IS NOT NULL
GROUP BY mmsi, stay, port_id HAVING max(t) - min(t) >= 3600
