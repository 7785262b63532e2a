-- The event time of each JSON object, and its source.
-- uses: feed_documents
SELECT message_id, if(seconds BETWEEN -62135596800 AND 253402300799, to_timestamp(seconds), NULL) AS observed_at,
       if(sent IS NULL, 'received_at', taken) AS time_source
FROM (SELECT message_id,
             if(coalesce((doc -> 'timestampExternal')::VARCHAR, 'null')
                    IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}'), 'time', 'timestampExternal') AS taken,
             if(json_type(doc -> taken) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> taken AS DOUBLE), NULL)
                 AS sent,
             floor(coalesce(if(sent > 1e12, sent / 1000, sent), epoch_us(received_at) / 1e6)) AS seconds
      FROM feed_documents WHERE json_type(doc) = 'OBJECT')
