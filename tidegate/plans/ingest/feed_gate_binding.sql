-- Decoded positions under the gates whose boxes hold them.
-- uses: decode_locations
SELECT DISTINCT message_id, gate, observed_at, mmsi, latitude, longitude, vessel_class, capacity_dwt
FROM decode_locations
JOIN sea_regions ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
LEFT JOIN vessel_register USING (mmsi)
WHERE gate IS NOT NULL
