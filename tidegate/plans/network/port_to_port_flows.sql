-- Consecutive calls at different ports.
-- uses: port_calls
SELECT from_port_id, port_id AS to_port_id, count(*) AS voyages, count(DISTINCT mmsi) AS vessels,
       coalesce(sum(capacity_dwt), 0)::BIGINT AS capacity_dwt, avg(hours) AS mean_hours
FROM (SELECT *, lag(port_id) OVER history AS from_port_id,
             (epoch_us(arrived_at) - epoch_us(lag(departed_at) OVER history)) / 3600e6 AS hours
      FROM port_calls WINDOW history AS (PARTITION BY mmsi ORDER BY arrived_at))
LEFT JOIN vessel_register USING (mmsi)
WHERE from_port_id <> port_id GROUP BY ALL
