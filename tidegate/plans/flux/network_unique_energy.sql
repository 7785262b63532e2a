-- Laden energy per day, gross and for the crossings that open a voyage.
-- uses: buffered_crossings, cargo_factors
SELECT make_timestamp(epoch_us(crossed_at))::DATE AS event_date, count(*) AS laden_crossings,
       sum(gj)::DOUBLE AS gross_energy_gj, count(*) FILTER (opens) AS voyages,
       sum(if(opens, gj, 0))::DOUBLE AS unique_energy_gj
FROM (SELECT *, coalesce(capacity_dwt * ncv, 0) AS gj,
             NOT lag(laden, 1, false) OVER (PARTITION BY mmsi ORDER BY crossed_at, gate) AS opens
      FROM buffered_crossings LEFT JOIN cargo_factors USING (vessel_class))
WHERE laden GROUP BY ALL
