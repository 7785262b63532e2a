-- Sums by direction and commodity.
-- uses: crossing_events
SELECT gate, event_date, direction, commodity, bool_and(laden) AS laden, count(*) AS crossings,
       sum(capacity_dwt)::BIGINT AS capacity_dwt, sum(energy_gj::DECIMAL(18, 6))::DOUBLE AS energy_gj
FROM crossing_events GROUP BY ALL
