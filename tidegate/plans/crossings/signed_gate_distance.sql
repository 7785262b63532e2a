-- Each report's distance from the line, and its side.
-- uses: located_reports
SELECT gate, mmsi, observed_at, sent_latitude AS latitude, sent_longitude AS longitude, d AS distance_nm, side
FROM located_reports
