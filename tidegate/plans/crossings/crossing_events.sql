-- One event per change of sides.
-- uses: side_changes, cargo_factors
SELECT gate, observed_at AS "timestamp", event_date, mmsi, side AS direction, vessel_class, capacity_dwt,
       side = laden_direction AS laden, 'direction' AS laden_method, commodity,
       capacity_dwt * ncv::DOUBLE AS energy_gj
FROM side_changes LEFT JOIN cargo_factors USING (vessel_class)
