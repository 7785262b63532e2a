-- The headline of each captured day.
-- uses: live_capture, feed_gate_binding, gate_planes, cargo_factors
WITH sides AS (
    SELECT *, sign(gx * ((latitude - start_lat) * 60) - gy * ((longitude - start_lon) * k)) AS s,
           if(s > 0, 'outbound', 'inbound') = laden_direction AS laden
    FROM feed_gate_binding SEMI JOIN live_capture USING (latitude, longitude) JOIN gate_planes USING (gate)
    WHERE NOT revised),
flux AS (
    SELECT gate, make_timestamp(epoch_us(observed_at))::DATE AS event_date, count(*) AS crossings,
           round(sum(capacity_dwt * ncv) FILTER (laden))::BIGINT AS energy
    FROM (FROM sides QUALIFY s * lag(s) OVER (PARTITION BY gate, mmsi ORDER BY observed_at, latitude, longitude) < 0)
    LEFT JOIN cargo_factors USING (vessel_class)
    GROUP BY ALL)
SELECT event_date, published_crossings, active_gates, gj / 1e6 AS total_pj,
       active_gates || ' gates · ' || round(gj * 0.000001, 1) || ' PJ observed on ' || event_date AS status
FROM (SELECT event_date, coalesce(sum(crossings), 0)::BIGINT AS published_crossings,
             count(*) FILTER (energy > 0) AS active_gates, coalesce(sum(energy) FILTER (energy > 0), 0)::BIGINT AS gj
      FROM (SELECT DISTINCT make_timestamp(epoch_us(observed_at))::DATE AS event_date FROM live_capture)
      LEFT JOIN flux USING (event_date)
      GROUP BY ALL)
