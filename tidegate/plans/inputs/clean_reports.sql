-- One usable report per gate, vessel and time, with its distance and its place as a unit vector.
-- uses: located_reports
SELECT * REPLACE (if(sog >= 0 AND sog < 102.3, sog, NULL) AS sog, if(cog >= 0 AND cog < 360, cog, NULL) AS cog),
       [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))] AS place
FROM (SELECT *, count(*) OVER (PARTITION BY gate, mmsi, t) AS copies
      FROM located_reports WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
      QUALIFY row_number() OVER (PARTITION BY gate, mmsi, t
                                 ORDER BY arrival, latitude, longitude, sog, cog, vessel_class, capacity_dwt) = 1)
