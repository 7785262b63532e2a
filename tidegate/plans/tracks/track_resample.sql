-- Reports on a quarter hour, and the quarter hours between reports at most an hour apart.
-- uses: clean_steps
SELECT gate, mmsi, observed_at AS tick_at, latitude, longitude, false AS interpolated
FROM clean_steps WHERE t % 900 = 0
UNION ALL
SELECT gate, mmsi, to_timestamp(tick), lat0 + (tick - t0) / (t - t0) * (latitude - lat0),
       lon0 + (tick - t0) / (t - t0) * (longitude - lon0), true
FROM (SELECT *, 900 * unnest(range(floor(t0 / 900)::BIGINT + 1, ceil(t / 900)::BIGINT)) AS tick
      FROM clean_steps WHERE t - t0 <= 3600)
