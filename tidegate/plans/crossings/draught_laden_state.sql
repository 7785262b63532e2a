-- Each crossing with the latest draught of the 48 hours before it.
-- uses: crossing_events
SELECT gate, mmsi, "timestamp", direction, draught_m, e.laden AS laden_by_direction,
       coalesce(draught_m >= 0.75::DOUBLE * design, e.laden) AS laden,
       if(draught_m + design IS NULL, 'direction', 'draught') AS laden_method
FROM (SELECT c.*, if(epoch_us(c."timestamp") - epoch_us(reported_at) <= 48 * 3600e6, draught, NULL) AS draught_m
      FROM crossing_events c
      ASOF LEFT JOIN (SELECT mmsi, reported_at, max(draught_m) AS draught FROM vessel_metadata
                      WHERE draught_m > 0 AND isfinite(draught_m) GROUP BY ALL) m
          ON c.mmsi = m.mmsi AND c."timestamp" >= reported_at) e
LEFT JOIN (SELECT mmsi, design_draught_m AS design FROM vessel_register
           WHERE design_draught_m > 0 AND isfinite(design_draught_m)) USING (mmsi)
