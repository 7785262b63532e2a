-- The first thing wrong with each proposed edit.
SELECT revision_id, gate,
       CASE WHEN retired THEN 'ok'
            WHEN NOT coalesce(isfinite(start_lat + start_lon + end_lat + end_lon), false) THEN 'missing_coordinate'
            WHEN greatest(abs(start_lat), abs(end_lat)) > 90 OR greatest(abs(start_lon), abs(end_lon)) > 180
                THEN 'out_of_range'
            WHEN start_lat = end_lat AND start_lon = end_lon THEN 'zero_length'
            WHEN coalesce(laden_direction, '') NOT IN ('inbound', 'outbound') THEN 'bad_direction'
            ELSE 'ok' END AS verdict
FROM gate_revisions
