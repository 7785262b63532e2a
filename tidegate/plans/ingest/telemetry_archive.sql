-- What arrived of each gate on each day.
SELECT make_timestamp(epoch_us(received_at))::DATE AS chunk_date, gate, count(*) AS reports,
       count(DISTINCT mmsi) AS vessels, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM telemetry GROUP BY ALL
