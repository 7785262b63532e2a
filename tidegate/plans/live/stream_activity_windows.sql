-- Each punctual report in the four hour-long windows that hold it.
-- uses: punctual_reports
SELECT gate, to_timestamp((floor(t / 900) - back) * 900) AS window_start, count(*) AS reports,
       count(DISTINCT mmsi) AS vessels, avg(sog) FILTER (sog >= 0 AND sog < 102.3) AS mean_sog
FROM (SELECT *, unnest(range(4)) AS back FROM punctual_reports) GROUP BY ALL
