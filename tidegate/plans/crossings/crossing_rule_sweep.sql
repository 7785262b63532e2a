-- Buffered crossings under five buffers and three gap limits.
-- uses: clean_reports
WITH buffers AS (SELECT unnest([0, 0.1, 0.25, 0.5, 1])::DOUBLE AS buffer_nm),
changes AS (
    SELECT gate, buffer_nm, side = laden_direction AS laden, (t - lag(t) OVER track) / 3600 AS hours
    FROM clean_reports JOIN buffers ON abs(d) > buffer_nm
    WINDOW track AS (PARTITION BY buffer_nm, gate, mmsi ORDER BY t)
    QUALIFY side <> lag(side) OVER track)
SELECT gate, buffer_nm, max_gap_hours, count(*) FILTER (hours <= max_gap_hours) AS crossings,
       count(*) FILTER (hours <= max_gap_hours AND laden) AS laden_crossings
FROM (SELECT gate, buffer_nm, unnest([1, 4, 24]) AS max_gap_hours FROM gates, buffers)
LEFT JOIN changes USING (gate, buffer_nm)
GROUP BY gate, buffer_nm, max_gap_hours
