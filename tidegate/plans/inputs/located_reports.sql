-- The reports of the presently listed gates, with their distances.
-- uses: report_distances
SELECT * FROM report_distances WHERE NOT revised
