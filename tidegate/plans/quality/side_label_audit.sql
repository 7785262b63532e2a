-- Computed sides against hand-written labels.
-- uses: located_reports
SELECT gate, count(mmsi) AS observations, count(d) FILTER (isfinite(signed_gate_distance_nm)) AS compared,
       count(*) FILTER (isfinite(signed_gate_distance_nm) AND (d < 0) <> (signed_gate_distance_nm < 0)) AS mismatches,
       compared > 0 AND mismatches = 0 AS passed
FROM gates LEFT JOIN located_reports USING (gate) GROUP BY gate
