-- Each gate's metadata with the number and date range of its events.
-- uses: gate_metadata, crossing_events
SELECT m.*, count(gate) AS published_crossings, min(event_date) AS first_date, max(event_date) AS last_date
FROM gate_metadata m LEFT JOIN crossing_events ON gate = name
GROUP BY ALL
