-- Consecutive buffered crossings at different gates, made at under 50 knots.
-- uses: buffered_crossings, gate_metadata
SELECT from_gate, gate AS to_gate, mmsi, crossed_at, capacity_dwt, hours
FROM (SELECT *, lag(gate) OVER history AS from_gate,
             (epoch_us(crossed_at) - epoch_us(lag(crossed_at) OVER history)) / 3600e6 AS hours
      FROM buffered_crossings WINDOW history AS (PARTITION BY mmsi ORDER BY crossed_at, gate))
JOIN gate_metadata a ON a.name = from_gate
JOIN gate_metadata b ON b.name = gate
WHERE from_gate <> gate AND 120 * degrees(asin(sqrt(least(1, abs(sin(radians(b.lat - a.lat) / 2) ** 2
                     + cos(radians(a.lat)) * cos(radians(b.lat))
                     * sin(radians(b.lon - a.lon) / 2) ** 2))))) < 50 * hours
