-- Each message with its payload as JSON, if it is that, and the kind and vessel id of its topic.
SELECT *, if(json_valid(payload), payload, NULL)::JSON AS doc,
       regexp_extract(topic, '^vessels-v2/[^/]*/(location|metadata)$', 1) AS kind,
       try_cast(regexp_extract(topic, '^vessels-v2/([0-9]+)/', 1) AS BIGINT) AS mmsi
FROM feed_messages
