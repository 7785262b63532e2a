-- The location messages that decode.
-- uses: judged_locations
SELECT message_id, observed_at, mmsi, latitude, longitude, sog, cog FROM judged_locations WHERE reason IS NULL
