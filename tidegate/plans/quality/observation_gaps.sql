-- Intervals of moving vessels, and those longer than half an hour.
-- uses: clean_steps
SELECT gate, event_date, count(*) AS intervals, count(*) FILTER (t - t0 > 1800) AS gaps,
       coalesce(sum(floor(t - t0)) FILTER (t - t0 > 1800), 0)::BIGINT AS gap_seconds,
       count(DISTINCT mmsi) FILTER (t - t0 > 1800) AS vessels_with_gaps,
       count(*) FILTER (t - t0 > 1800 AND sign(d) * sign(d0) < 0) AS gaps_across_line
FROM clean_steps WHERE t - t0 <= 4 * 3600 AND sog0 >= 3 GROUP BY ALL
