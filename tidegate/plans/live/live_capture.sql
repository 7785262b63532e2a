-- The decoded positions inside the default box.
-- uses: decode_locations
SELECT * EXCLUDE (message_id) FROM decode_locations
WHERE latitude BETWEEN 59.2 AND 60.5 AND longitude BETWEEN 22.0 AND 28.5
