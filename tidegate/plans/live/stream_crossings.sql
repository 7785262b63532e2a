-- The crossing events of the reports that arrived within two hours.
-- uses: located_reports, cargo_factors
SELECT gate, observed_at AS "timestamp", event_date, mmsi, side AS direction, vessel_class, capacity_dwt,
       side = laden_direction AS laden, 'direction' AS laden_method, commodity,
       capacity_dwt * ncv::DOUBLE AS energy_gj
FROM located_reports LEFT JOIN cargo_factors USING (vessel_class)
WHERE arrival - t <= 7200
WINDOW track AS (PARTITION BY gate, mmsi ORDER BY t, latitude, longitude, vessel_class, capacity_dwt)
QUALIFY sign(d) * sign(lag(d) OVER track) < 0
