-- Every report's distance d from its gate's line, under either registry.
-- uses: reports, gate_planes
SELECT *, (gx * ((latitude - start_lat) * 60) - gy * ((longitude - start_lon) * k)) / sqrt(gx * gx + gy * gy) AS d,
       CASE sign(d) WHEN 1 THEN 'outbound' WHEN -1 THEN 'inbound' WHEN 0 THEN 'on_line' END AS side
FROM reports JOIN gate_planes USING (gate)
