-- Laden flux with capacities from the report, the register or the class's median.
-- uses: crossing_events, cargo_factors
WITH events AS (
    SELECT gate, event_date, coalesce(e.vessel_class, r.vessel_class) AS vessel_class,
           if(e.capacity_dwt > 0, e.capacity_dwt, NULL) AS own, if(r.capacity_dwt > 0, r.capacity_dwt, NULL) AS listed
    FROM crossing_events e LEFT JOIN vessel_register r USING (mmsi) WHERE laden),
medians AS (
    SELECT vessel_class, list(capacity_dwt ORDER BY capacity_dwt)[(count(*) + 1) // 2] AS typical
    FROM vessel_register WHERE capacity_dwt > 0 GROUP BY ALL)
SELECT gate, event_date, count(own) AS from_report, count(listed) FILTER (own IS NULL) AS from_register,
       count(typical) FILTER (coalesce(own, listed) IS NULL) AS from_class,
       count(*) FILTER (coalesce(own, listed, typical) IS NULL) AS unfilled,
       sum(coalesce(own, listed, typical, 0))::BIGINT AS laden_capacity_dwt,
       coalesce(sum(coalesce(own, listed, typical) * ncv), 0)::DOUBLE AS energy_gj
FROM events LEFT JOIN medians USING (vessel_class) LEFT JOIN cargo_factors USING (vessel_class)
GROUP BY ALL
