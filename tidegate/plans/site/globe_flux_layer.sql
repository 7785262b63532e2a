-- The active gates with their intensity and the end of a nine-degree arc.
-- uses: gate_flux_join
SELECT name, lat, lon, laden_direction, outbound_bearing_deg, energy_gj / 1e6 AS pj, laden_crossings,
       energy_gj / greatest(1e6, max(energy_gj) OVER ()) AS intensity, degrees(p2) AS arc_lat,
       (lon + degrees(atan2(sin(b) * sin(a) * cos(p), cos(a) - sin(p) * sin(p2))) + 540) % 360 - 180 AS arc_lon
FROM (SELECT *, radians(lat) AS p, radians(outbound_bearing_deg) AS b, radians(9) AS a,
             asin(sin(p) * cos(a) + cos(p) * sin(a) * cos(b)) AS p2
      FROM gate_flux_join WHERE energy_gj > 0)
