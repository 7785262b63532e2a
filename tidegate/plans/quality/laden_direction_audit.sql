-- How often the laden flags by draught and by direction agree.
-- uses: draught_laden_state
SELECT gate, count(*) AS crossings, count(*) FILTER (laden_method = 'draught') AS compared,
       count(*) FILTER (laden_method = 'draught' AND laden = laden_by_direction) / nullif(compared, 0)
           AS agreeing_share,
       CASE WHEN compared < 20 THEN 'too_few'
            WHEN agreeing_share >= 0.7 THEN 'confirmed'
            WHEN 1 - agreeing_share >= 0.7 THEN 'reversed'
            ELSE 'both_ways' END AS verdict
FROM draught_laden_state GROUP BY gate
