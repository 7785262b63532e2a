-- Delays, and reports overtaken by a newer one.
-- uses: reports
SELECT gate, event_date, count(*) AS reports, count(*) FILTER (delay < 0) AS clock_ahead,
       count(*) FILTER (delay > 7200) AS late_reports, max(delay)::BIGINT AS max_delay_seconds,
       count(*) FILTER (first_newer_arrival < arrival) AS out_of_order
FROM (SELECT *, floor(arrival - t) AS delay,
             min(arrival) OVER (PARTITION BY gate, mmsi ORDER BY epoch_us(observed_at)
                                RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS first_newer_arrival
      FROM reports)
GROUP BY ALL
