-- Each location message decoded as far as it goes, with the first reason to drop it.
-- uses: feed_documents, message_event_time
WITH sent AS (
    SELECT *, CASE WHEN (doc ->> 'lat') IS NOT NULL AND (doc ->> 'lon') IS NOT NULL THEN [doc ->> 'lon', doc ->> 'lat']
                   WHEN json_array_length(doc, '$.geometry.coordinates') = 2
                       THEN [doc ->> '$.geometry.coordinates[0]', doc ->> '$.geometry.coordinates[1]'] END AS pair
    FROM feed_documents LEFT JOIN message_event_time USING (message_id) WHERE kind = 'location'),
typed AS (
    SELECT *, list_transform([pair[2], pair[1], doc ->> 'sog', doc ->> 'cog'], lambda v:
                  if(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(v AS DOUBLE), NULL)) AS n
    FROM sent)
SELECT *, n[1] AS latitude, n[2] AS longitude, n[3] AS sog, n[4] AS cog,
       CASE WHEN mmsi IS NULL THEN 'bad_vessel_id'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN pair[1] IS NULL OR pair[2] IS NULL THEN 'no_coordinates'
            WHEN n[1] IS NULL OR n[2] IS NULL THEN 'bad_coordinates'
            WHEN observed_at IS NULL THEN 'bad_time' END AS reason
FROM typed
