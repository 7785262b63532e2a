-- Energy scaled by each ship's load, which runs from 0 at six tenths of its design draught to 1 at all of it.
-- uses: crossing_events, draught_laden_state
SELECT gate, event_date, count(*) AS crossings, count(draught_m) AS with_draught,
       coalesce(sum(energy_gj) FILTER (laden), 0) AS capacity_energy_gj,
       coalesce(sum(round(energy_gj * if(draught_m IS NULL, laden::INT,
                                         least(1, greatest(0, (draught_m / design_draught_m - 0.6) / 0.4))), 6)), 0)
           AS cargo_energy_gj
FROM crossing_events
LEFT JOIN (SELECT DISTINCT mmsi, "timestamp", draught_m FROM draught_laden_state WHERE laden_method = 'draught')
    USING (mmsi, "timestamp")
LEFT JOIN vessel_register USING (mmsi)
GROUP BY ALL
