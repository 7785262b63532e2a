-- The metadata messages as typed particulars.
-- uses: feed_documents
WITH typed AS (
    SELECT *, list_transform(['timestamp', 'type', 'refA', 'refB', 'refC', 'refD', 'draught'], lambda k:
                  if(json_type(doc -> k) IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> k AS BIGINT), NULL)) AS n,
           list_transform(['name', 'destination'], lambda k:
                  if(json_type(doc -> k) = 'VARCHAR', nullif(rtrim(doc ->> k, '@ '), ''), NULL)) AS texts
    FROM feed_documents WHERE kind = 'metadata' AND mmsi IS NOT NULL AND json_type(doc) = 'OBJECT')
SELECT message_id, mmsi,
       to_timestamp(floor(if(n[1] BETWEEN -62135596800000 AND 253402300799999,
                             n[1] / 1e3, epoch_us(received_at) / 1e6))) AS reported_at,
       texts[1] AS vessel_name, if(n[2] > 0, n[2], NULL) AS ship_type,
       if(n[3] + n[4] > 0, n[3] + n[4], NULL) AS length_m, if(n[5] + n[6] > 0, n[5] + n[6], NULL) AS beam_m,
       if(n[7] > 0, n[7] / 10, NULL) AS draught_m, texts[2] AS destination
FROM typed
