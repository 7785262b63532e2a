-- Each position with the latest metadata message of the day before it.
-- uses: decode_locations, decode_vessel_metadata
SELECT p.message_id, p.mmsi, observed_at, m.message_id AS metadata_id, ship_type, length_m, draught_m
FROM (SELECT *, epoch_us(received_at) AS us FROM decode_locations JOIN feed_messages USING (message_id)) p
LEFT JOIN (SELECT *, epoch_us(received_at) AS us FROM decode_vessel_metadata JOIN feed_messages USING (message_id)) m
    ON m.mmsi = p.mmsi AND m.us BETWEEN p.us - 86400000000 AND p.us
QUALIFY row_number() OVER (PARTITION BY p.message_id ORDER BY m.us DESC, m.message_id DESC) = 1
