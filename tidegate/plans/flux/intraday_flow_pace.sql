-- Each day's crossings up to every hour that has ended, against the same hours of the seven days before.
-- uses: reports, daily_crossings, crossing_events
WITH hours AS (
    SELECT c.gate, c.event_date, c.hour::INT AS hour, count(e.mmsi) AS crossings_so_far
    FROM (SELECT gate, event_date, unnest(range(24)) AS hour FROM daily_crossings) c
    LEFT JOIN crossing_events e
      ON e.gate = c.gate AND e.event_date = c.event_date AND hour(make_timestamp(epoch_us(e.timestamp))) <= c.hour
    WHERE epoch(c.event_date) + 3600 * (c.hour + 1) <= (SELECT max(arrival) FROM reports)
    GROUP BY 1, 2, 3)
SELECT *, crossings_so_far / nullif(usual_so_far, 0) AS pace
FROM (SELECT *, if(count(*) OVER week = 7, avg(crossings_so_far) OVER week, NULL) AS usual_so_far FROM hours
      WINDOW week AS (PARTITION BY gate, hour ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
