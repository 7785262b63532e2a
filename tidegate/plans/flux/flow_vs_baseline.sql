-- Each day's capacity per direction against the seven days before.
-- uses: daily_crossings, crossing_events
WITH days AS (
    SELECT gate, direction, event_date, coalesce(sum(capacity_dwt), 0)::BIGINT AS capacity_dwt
    FROM (SELECT gate, event_date, unnest(['inbound', 'outbound']) AS direction FROM daily_crossings)
    LEFT JOIN crossing_events USING (gate, event_date, direction) GROUP BY ALL)
SELECT *, capacity_dwt / nullif(baseline_dwt, 0) AS flow_index,
       CASE sign(capacity_dwt - baseline_dwt) WHEN 1 THEN 'above' WHEN -1 THEN 'below' WHEN 0 THEN 'level' END AS status
FROM (SELECT *, if(count(*) OVER week = 7, avg(capacity_dwt) OVER week, NULL) AS baseline_dwt FROM days
      WINDOW week AS (PARTITION BY gate, direction ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
