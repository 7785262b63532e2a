-- Crossings and hours heard against the seven days before.
-- uses: coverage_daily
SELECT *, CASE WHEN flow_ratio + coverage_ratio IS NULL THEN 'no_baseline'
               WHEN coverage_ratio < 0.5 THEN 'coverage_drop'
               WHEN flow_ratio < 0.5 THEN 'flow_drop'
               WHEN flow_ratio > 2 THEN 'flow_surge'
               ELSE 'normal' END AS verdict
FROM (SELECT gate, event_date,
             if(count(*) OVER week = 7, observed_crossings / nullif(avg(observed_crossings) OVER week, 0), NULL)
                 AS flow_ratio,
             if(count(*) OVER week = 7, hours_covered / nullif(avg(hours_covered) OVER week, 0), NULL)
                 AS coverage_ratio
      FROM coverage_daily
      WINDOW week AS (PARTITION BY gate ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
