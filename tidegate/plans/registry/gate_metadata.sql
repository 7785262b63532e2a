-- Each gate's midpoint and outbound bearing.
-- uses: gate_planes
SELECT gate AS name, (start_lat + end_lat) / 2 AS lat, (start_lon + end_lon) / 2 AS lon, laden_direction,
       round_even((degrees(atan2(-gy, gx)) + 360) % 360, 1) AS outbound_bearing_deg
FROM gate_planes WHERE NOT revised
