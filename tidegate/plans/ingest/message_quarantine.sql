-- The location messages that do not decode.
-- uses: judged_locations
SELECT message_id, topic, payload, reason FROM judged_locations WHERE reason IS NOT NULL
