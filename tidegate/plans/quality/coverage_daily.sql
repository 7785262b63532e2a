-- Reception per gate and day.
-- uses: daily_crossings, reports, clean_reports
WITH heard AS (
    SELECT gate, event_date, count(*) AS clean, count(DISTINCT mmsi) AS ids, count(DISTINCT floor(t / 3600)) AS hours,
           greatest(max(silence), epoch(event_date + 1) - max(t)) AS longest
    FROM (SELECT *, t - coalesce(lag(t) OVER (PARTITION BY gate, event_date ORDER BY t), epoch(event_date)) AS silence
          FROM clean_reports)
    GROUP BY gate, event_date)
SELECT gate, event_date, observed_crossings, coalesce(raw, 0) AS raw_reports, coalesce(clean, 0) AS clean_reports,
       coalesce(ids, 0) AS vessels, coalesce(hours, 0) AS hours_covered,
       floor(coalesce(longest, 86400))::BIGINT AS longest_silence_seconds
FROM daily_crossings
LEFT JOIN (SELECT gate, event_date, count(*) AS raw FROM reports GROUP BY ALL) USING (gate, event_date)
LEFT JOIN heard USING (gate, event_date)
