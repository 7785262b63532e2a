-- Arrivals per listed gate and hour.
-- uses: located_reports
SELECT gate, to_timestamp(floor(arrival / 3600) * 3600) AS hour_start, count(*) AS reports,
       count(*) FILTER (arrival - t > 7200) AS too_late, count(*) FILTER (arrival < t) AS clock_ahead,
       count(*) FILTER ((abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE) AS bad_positions,
       floor(max(arrival - t))::BIGINT AS max_delay_seconds
FROM located_reports
GROUP BY ALL
