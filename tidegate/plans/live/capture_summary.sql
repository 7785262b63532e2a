-- The size of a capture.
-- uses: live_capture
SELECT count(*) AS observations_in_bbox, count(DISTINCT mmsi) AS distinct_vessels FROM live_capture
