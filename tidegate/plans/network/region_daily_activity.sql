-- Reports, vessels and tonnage per region and day.
-- uses: clean_reports
SELECT region_name, event_date, sum(n)::BIGINT AS reports, count(*) AS vessels,
       coalesce(sum(dwt), 0)::BIGINT AS capacity_dwt
FROM (SELECT region_name, event_date, mmsi, count(*) AS n, max(capacity_dwt) AS dwt
      FROM clean_reports
      JOIN sea_regions ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
      GROUP BY ALL)
GROUP BY ALL
