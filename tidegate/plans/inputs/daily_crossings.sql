-- Every listed gate's number of events on every day that the telemetry spans.
-- uses: reports, daily_flux
SELECT gate, event_date, coalesce(observed_crossings, 0) AS observed_crossings
FROM (SELECT gate, event_date::DATE AS event_date
      FROM gates,
           (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS event_date
            FROM reports))
LEFT JOIN daily_flux USING (gate, event_date)
