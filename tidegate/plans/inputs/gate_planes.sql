-- Each gate's flat plane, in the present and in the revised registry.
-- uses: gate_registry_upsert
SELECT *, 60 * cos(radians((start_lat + end_lat) / 2)) AS k,
       (end_lon - start_lon) * k AS gx, (end_lat - start_lat) * 60 AS gy
FROM (SELECT *, false AS revised FROM gates
      UNION ALL
      SELECT * EXCLUDE (revision_id), true FROM gate_registry_upsert)
