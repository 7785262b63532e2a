-- Each decoded position once.
-- uses: decode_locations
SELECT DISTINCT * EXCLUDE (message_id) FROM decode_locations
