-- Runs of two or more days below half the gate's median.
-- uses: daily_crossings
WITH days AS (
    SELECT *, median(observed_crossings) OVER (PARTITION BY gate) AS normal_crossings FROM daily_crossings),
spells AS (
    SELECT *, count(*) FILTER (observed_crossings >= normal_crossings / 2)
                  OVER (PARTITION BY gate ORDER BY event_date) AS spell
    FROM days)
SELECT gate, min(event_date) AS first_day, max(event_date) AS last_day, normal_crossings,
       sum(observed_crossings)::BIGINT AS crossings, sum(normal_crossings - observed_crossings) AS shortfall,
       max(event_date) = (SELECT max(event_date) FROM days) AS ongoing
FROM spells WHERE observed_crossings < normal_crossings / 2
GROUP BY gate, spell, normal_crossings HAVING count(*) >= 2
