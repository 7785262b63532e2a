-- Every gate with the report day's laden flux.
-- uses: gate_metadata, daily_flux
SELECT m.*, coalesce(observed_energy_gj, 0) AS energy_gj, coalesce(f.laden_crossings, 0) AS laden_crossings
FROM gate_metadata m LEFT JOIN daily_flux f ON f.gate = m.name AND event_date = '2026-07-17'
