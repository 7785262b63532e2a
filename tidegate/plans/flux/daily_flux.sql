-- The seven measures per gate and day.
-- uses: crossing_events, cargo_factors
SELECT gate, event_date, count(*) AS observed_crossings,
       count(nullif(direction, 'outbound')) AS inbound_crossings,
       count(nullif(direction, 'inbound')) AS outbound_crossings,
       sum(capacity_dwt)::BIGINT AS observed_capacity_dwt, sum(laden::INT)::BIGINT AS laden_crossings,
       sum(if(laden, capacity_dwt, NULL))::BIGINT AS laden_capacity_dwt,
       round(sum(if(laden, capacity_dwt * ncv, NULL)))::BIGINT AS observed_energy_gj
FROM crossing_events LEFT JOIN cargo_factors USING (vessel_class)
GROUP BY ALL
