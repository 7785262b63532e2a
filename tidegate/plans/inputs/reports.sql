-- Telemetry with non-finite doubles as nulls, the UTC day, and both times in epoch seconds.
SELECT * REPLACE (
           if(isfinite(latitude), latitude, NULL) AS latitude,
           if(isfinite(longitude), longitude, NULL) AS longitude,
           if(isfinite(sog), sog, NULL) AS sog,
           if(isfinite(cog), cog, NULL) AS cog),
       telemetry.latitude AS sent_latitude, telemetry.longitude AS sent_longitude,
       make_timestamp(epoch_us(observed_at))::DATE AS event_date,
       epoch_us(observed_at) / 1e6 AS t,
       epoch_us(received_at) / 1e6 AS arrival
FROM telemetry
