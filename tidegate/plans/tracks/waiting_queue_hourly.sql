-- Vessels whose last report of the hour is slower than a knot.
-- uses: clean_reports
SELECT gate, to_timestamp(floor(t / 3600) * 3600) AS hour_start, side, count(*) AS waiting_vessels,
       coalesce(sum(capacity_dwt), 0)::BIGINT AS waiting_capacity_dwt
FROM (FROM clean_reports QUALIFY t = max(t) OVER (PARTITION BY gate, mmsi, floor(t / 3600)))
WHERE sog < 1 GROUP BY ALL
