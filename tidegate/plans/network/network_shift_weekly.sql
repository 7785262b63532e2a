-- Every link's legs in every week, beside the week before.
-- uses: gate_legs
WITH dated AS (SELECT *, date_trunc('week', make_timestamp(epoch_us(crossed_at)))::DATE AS week_start FROM gate_legs),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM dated),
counts AS (
    SELECT from_gate, to_gate, week_start, count(mmsi) AS legs
    FROM (SELECT DISTINCT from_gate, to_gate, weeks.week_start FROM dated, weeks)
    LEFT JOIN dated USING (from_gate, to_gate, week_start) GROUP BY ALL)
SELECT from_gate, to_gate, week_start, legs, legs - lag(legs) OVER link AS legs_change, share,
       lag(share) OVER link AS previous_share
FROM (SELECT *, legs / nullif(sum(legs) OVER (PARTITION BY from_gate, week_start), 0) AS share FROM counts)
WINDOW link AS (PARTITION BY from_gate, to_gate ORDER BY week_start)
