-- Weekly laden energy at four levels, each of which adds up to the week's total.
-- uses: crossing_events
SELECT *, energy_gj / nullif(sum(energy_gj) OVER (PARTITION BY week_start) / 4, 0) AS share_of_week
FROM (SELECT week_start, gate, commodity, count(*) AS laden_crossings, sum(gj::DECIMAL(18, 6))::DOUBLE AS energy_gj
      FROM (SELECT date_trunc('week', event_date)::DATE AS week_start, gate,
                   coalesce(commodity, 'unknown') AS commodity, coalesce(energy_gj, 0) AS gj
            FROM crossing_events WHERE laden)
      GROUP BY week_start, CUBE (gate, commodity))
