-- Crossings, vessels and capacity by direction and class.
-- uses: crossing_events
SELECT gate, event_date, direction, vessel_class, count(*) AS crossings, count(DISTINCT mmsi) AS vessels,
       sum(capacity_dwt)::BIGINT AS capacity_dwt
FROM crossing_events GROUP BY ALL
