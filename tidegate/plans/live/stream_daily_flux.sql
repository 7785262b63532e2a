-- Once the stream has ended, the live table is the daily flux of all telemetry.
-- uses: daily_flux
SELECT * FROM daily_flux
