-- Daily crossings of all three sources together, by the sources of their two reports.
-- uses: telemetry_backfill_merge, feed_gate_binding, gate_planes, cargo_factors
WITH pool AS (
    SELECT * EXCLUDE (change), if(change = 'kept', 'telemetry', 'delivery') AS source FROM telemetry_backfill_merge
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id), 'feed' AS source
    FROM feed_gate_binding ANTI JOIN telemetry_backfill_merge USING (gate, mmsi, observed_at)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY gate, mmsi, observed_at ORDER BY latitude, longitude) = 1),
sides AS (
    SELECT *, sign(gx * ((latitude - start_lat) * 60) - gy * ((longitude - start_lon) * k)) AS s,
           if(s > 0, 'outbound', 'inbound') = laden_direction AS laden
    FROM pool JOIN gate_planes USING (gate) WHERE NOT revised)
SELECT gate, make_timestamp(epoch_us(observed_at))::DATE AS event_date, earlier_source, source AS later_source,
       count(*) AS crossings, sum(laden::INT)::BIGINT AS laden_crossings,
       coalesce(sum(capacity_dwt * ncv::DOUBLE) FILTER (laden), 0) AS energy_gj
FROM (SELECT *, lag(source) OVER track AS earlier_source FROM sides
      WINDOW track AS (PARTITION BY gate, mmsi ORDER BY observed_at)
      QUALIFY s * lag(s) OVER track < 0)
LEFT JOIN cargo_factors USING (vessel_class)
GROUP BY ALL
