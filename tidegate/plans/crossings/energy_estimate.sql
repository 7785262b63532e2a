-- The energy of a full cargo, for each class and capacity that a vessel has reported.
-- uses: cargo_factors
SELECT DISTINCT mmsi, vessel_class, capacity_dwt, commodity, ncv::DOUBLE AS ncv_gj_per_t,
       capacity_dwt * ncv::DOUBLE AS energy_gj
FROM telemetry LEFT JOIN cargo_factors USING (vessel_class)
