-- Lagged correlation between every two gates.
-- uses: daily_crossings
SELECT lead_gate, follow_gate, lag_days, count(b.gate) AS days,
       if(days >= 3, round(nullif(corr(a.observed_crossings, b.observed_crossings), 'nan'), 6) + 0, NULL)
           AS correlation
FROM (SELECT p.gate AS lead_gate, q.gate AS follow_gate, unnest(range(8))::INT AS lag_days
      FROM gates p JOIN gates q ON p.gate <> q.gate)
LEFT JOIN daily_crossings a ON a.gate = lead_gate
LEFT JOIN daily_crossings b ON b.gate = follow_gate AND b.event_date = a.event_date + lag_days
GROUP BY lead_gate, follow_gate, lag_days
