-- Each vessel's commonest class against the register.
WITH classes AS (
    SELECT mmsi, count(vessel_class) AS class_count, first(vessel_class ORDER BY n DESC, vessel_class) AS reported_class
    FROM (SELECT mmsi, vessel_class, count(vessel_class) AS n FROM telemetry GROUP BY ALL) GROUP BY ALL)
SELECT mmsi, class_count, reported_class, vessel_class AS registered_class,
       CASE WHEN reported_class IS NULL THEN 'unreported'
            WHEN vessel_class IS NULL THEN 'unregistered'
            WHEN reported_class = vessel_class THEN 'match'
            WHEN translate(trim(reported_class, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_')
               = translate(trim(vessel_class, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_')
                THEN 'spelling'
            ELSE 'conflict' END AS verdict
FROM classes LEFT JOIN vessel_register USING (mmsi)
