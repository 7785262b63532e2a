-- The flux of buffered crossings, spikes aside, that are recent, slow enough and between the gate's ends.
-- uses: clean_reports, position_spikes, cargo_factors
WITH pairs AS (
    SELECT *, side AS direction, side = laden_direction AS laden, t - lag(t) OVER track AS seconds,
           120 * degrees(asin(list_distance(place, lag(place) OVER track) / 2)) AS nm,
           lag(d) OVER track / (lag(d) OVER track - d) AS f,
           lag(latitude) OVER track AS lat0, lag(longitude) OVER track AS lon0
    FROM clean_reports ANTI JOIN position_spikes USING (gate, mmsi, observed_at) WHERE abs(d) > 0.25
    WINDOW track AS (PARTITION BY gate, mmsi ORDER BY t)
    QUALIFY side <> lag(side) OVER track)
SELECT gate, event_date, count(*) AS observed_crossings,
       count(nullif(direction, 'outbound')) AS inbound_crossings,
       count(nullif(direction, 'inbound')) AS outbound_crossings,
       sum(capacity_dwt)::BIGINT AS observed_capacity_dwt, sum(laden::INT)::BIGINT AS laden_crossings,
       sum(if(laden, capacity_dwt, NULL))::BIGINT AS laden_capacity_dwt,
       round(sum(if(laden, capacity_dwt * ncv, NULL)))::BIGINT AS observed_energy_gj
FROM pairs LEFT JOIN cargo_factors USING (vessel_class)
WHERE seconds <= 4 * 3600 AND nm <= 50 * seconds / 3600
  AND gx * ((lon0 + f * (longitude - lon0) - start_lon) * k) + gy * ((lat0 + f * (latitude - lat0) - start_lat) * 60)
      BETWEEN 0 AND gx * gx + gy * gy
GROUP BY ALL
