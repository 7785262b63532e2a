-- The delivered lines that parse under their own file's header.
WITH split AS (
    SELECT file_path, line_no,
           list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM telemetry_lines WHERE line_text <> ''),
named AS (
    SELECT file_path,
           l.fields[list_position(h.fields, 'observed_at')] AS seen,
           l.fields[list_position(h.fields, 'mmsi')] AS id,
           l.fields[list_position(h.fields, 'latitude')] AS lat,
           l.fields[list_position(h.fields, 'longitude')] AS lon,
           l.fields[list_position(h.fields, 'signed_gate_distance_nm')] AS nm,
           l.fields[list_position(h.fields, 'vessel_class')] AS vessel_class,
           l.fields[list_position(h.fields, 'capacity_dwt')] AS dwt
    FROM split l JOIN split h USING (file_path)
    WHERE h.line_no = 1 AND l.line_no <> 1 AND len(l.fields) = len(h.fields))
SELECT file_path, regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.csv$', '') AS gate,
       to_timestamp(epoch(try_strptime(seen, '%Y-%m-%dT%H:%M:%SZ'))) AS observed_at, try_cast(id AS BIGINT) AS mmsi,
       try_cast(lat AS DOUBLE) AS latitude, try_cast(lon AS DOUBLE) AS longitude,
       try_cast(nm AS DOUBLE) AS signed_gate_distance_nm, vessel_class, try_cast(dwt AS BIGINT) AS capacity_dwt
FROM named
WHERE strftime(try_strptime(seen, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = seen
  AND id IS NOT NULL
  AND list_filter([id, dwt], lambda v: v IS NOT NULL
          AND NOT (regexp_full_match(v, '[+-]?\d+') AND try_cast(v AS BIGINT) IS NOT NULL)) = []
  AND list_filter([lat, lon, nm], lambda v: NOT regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = []
