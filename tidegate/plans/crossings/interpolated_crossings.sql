-- Where and when each pair of reports on opposite sides met the line.
-- uses: clean_steps
SELECT gate, mmsi, at0 AS before_at, observed_at AS after_at, side AS direction, f * (t - t0) AS offset_seconds,
       lat AS latitude, lon AS longitude,
       (gx * ((lon - start_lon) * k) + gy * ((lat - start_lat) * 60)) / (gx * gx + gy * gy) AS gate_fraction,
       gate_fraction BETWEEN 0 AND 1 AS within_gate
FROM (SELECT *, d0 / (d0 - d) AS f, lat0 + f * (latitude - lat0) AS lat, lon0 + f * (longitude - lon0) AS lon
      FROM clean_steps WHERE sign(d) * sign(d0) < 0)
