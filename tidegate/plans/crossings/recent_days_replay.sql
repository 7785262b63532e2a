-- The events of the seven days up to the latest report at a listed gate that did not come from the future.
-- uses: located_reports, crossing_events
SELECT * FROM crossing_events
WHERE (SELECT max(event_date) FROM located_reports WHERE t <= arrival) - event_date BETWEEN 0 AND 6
