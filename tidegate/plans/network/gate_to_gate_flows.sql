-- The legs on each link.
-- uses: gate_legs
SELECT from_gate, to_gate, count(*) AS legs, count(DISTINCT mmsi) AS vessels,
       coalesce(sum(capacity_dwt), 0)::BIGINT AS capacity_dwt, median(hours) AS median_hours
FROM gate_legs GROUP BY ALL
