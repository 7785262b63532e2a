-- Derive all events anew after every week of arrivals, and compare each state with the one before.
-- uses: reports, located_reports
WITH weeks AS (
    SELECT batch_week, row_number() OVER (ORDER BY batch_week) AS batch
    FROM (SELECT DISTINCT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS batch_week FROM reports)),
states AS (
    SELECT batch, gate, mmsi, t, side, vessel_class, capacity_dwt
    FROM located_reports JOIN weeks ON arrival < epoch(batch_week + 7)
    WINDOW track AS (PARTITION BY batch, gate, mmsi ORDER BY t, latitude, longitude, vessel_class, capacity_dwt)
    QUALIFY sign(d) * sign(lag(d) OVER track) < 0),
earlier AS (SELECT * REPLACE (batch + 1 AS batch) FROM states),
entries AS (
    SELECT batch, gate, 'added' AS kind FROM (FROM states EXCEPT ALL FROM earlier)
    UNION ALL SELECT batch, gate, 'retracted' FROM (FROM earlier EXCEPT ALL FROM states)
    UNION ALL SELECT batch, gate, 'stored' FROM states)
SELECT batch_week, gate, count(*) FILTER (kind = 'added') AS added,
       count(*) FILTER (kind = 'retracted') AS retracted, count(*) FILTER (kind = 'stored') AS "stored"
FROM (SELECT batch, batch_week, gate FROM weeks, gates) LEFT JOIN entries USING (batch, gate)
GROUP BY ALL
