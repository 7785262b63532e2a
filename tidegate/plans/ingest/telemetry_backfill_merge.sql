-- The clean reports with the latest delivery's reports merged in.
-- uses: clean_telemetry, telemetry_csv_scan
WITH delivered AS (
    SELECT * FROM telemetry_csv_scan SEMI JOIN gates USING (gate) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY gate, mmsi, observed_at
                               ORDER BY file_path DESC, latitude, longitude, vessel_class, capacity_dwt) = 1)
SELECT gate, mmsi, observed_at, coalesce(s.latitude, t.latitude) AS latitude,
       coalesce(s.longitude, t.longitude) AS longitude, coalesce(s.vessel_class, t.vessel_class) AS vessel_class,
       coalesce(s.capacity_dwt, t.capacity_dwt) AS capacity_dwt,
       CASE WHEN t.copies IS NULL THEN 'inserted'
            WHEN s.latitude <> t.latitude OR s.longitude <> t.longitude
              OR coalesce(s.vessel_class, t.vessel_class) IS DISTINCT FROM t.vessel_class
              OR coalesce(s.capacity_dwt, t.capacity_dwt) IS DISTINCT FROM t.capacity_dwt THEN 'updated'
            ELSE 'kept' END AS change
FROM clean_telemetry t FULL JOIN delivered s USING (gate, mmsi, observed_at)
