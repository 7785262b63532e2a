-- The report day's measures with their display texts.
-- uses: daily_flux
SELECT * EXCLUDE (event_date), format('{:,}', observed_energy_gj) AS energy_text,
       gate || ': ' || round(coalesce(observed_energy_gj, 0) * 0.000001, 1) || ' PJ' AS note
FROM daily_flux WHERE event_date = '2026-07-17'
