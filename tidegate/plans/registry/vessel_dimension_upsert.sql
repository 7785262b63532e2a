-- The latest known value of each particular.
SELECT mmsi,
       last(stripped ORDER BY reported_at, stripped) FILTER (stripped <> '') AS vessel_name,
       last(ship_type ORDER BY reported_at, ship_type) FILTER (ship_type > 0) AS ship_type,
       last(length_m ORDER BY reported_at, length_m) FILTER (length_m > 0) AS length_m,
       last(beam_m ORDER BY reported_at, beam_m) FILTER (beam_m > 0) AS beam_m,
       last(draught_m ORDER BY reported_at, draught_m) FILTER (draught_m > 0 AND isfinite(draught_m)) AS draught_m,
       max(reported_at) AS last_reported_at
FROM (SELECT *, rtrim(vessel_name, '@ ') AS stripped FROM vessel_metadata)
GROUP BY mmsi
