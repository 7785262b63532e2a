-- Derive each day anew from what had arrived by 01:00 of the next, and compare with the final figures.
-- uses: located_reports, daily_flux, cargo_factors
WITH released AS (
    SELECT * FROM located_reports
    JOIN (SELECT DISTINCT event_date AS release_day FROM located_reports) ON arrival < epoch(release_day + 1) + 3600
    WINDOW track AS (PARTITION BY release_day, gate, mmsi ORDER BY t, latitude, longitude, vessel_class, capacity_dwt)
    QUALIFY sign(d) * sign(lag(d) OVER track) < 0 AND event_date = release_day),
first_flux AS (
    SELECT gate, event_date, count(*) AS n, round(sum(capacity_dwt * ncv) FILTER (side = laden_direction)) AS gj
    FROM released LEFT JOIN cargo_factors USING (vessel_class) GROUP BY ALL)
SELECT gate, event_date, coalesce(n, 0) AS first_crossings, coalesce(observed_crossings, 0) AS final_crossings,
       coalesce(gj, 0)::BIGINT AS first_energy_gj, coalesce(observed_energy_gj, 0) AS final_energy_gj
FROM first_flux FULL JOIN daily_flux USING (gate, event_date)
WHERE first_crossings <> final_crossings OR first_energy_gj <> final_energy_gj
