-- Each day's active gates and their energy.
-- uses: daily_flux
SELECT event_date, active_gates, gj / 1e6 AS total_pj,
       active_gates || ' gates · ' || round(gj * 0.000001, 1) || ' PJ observed on ' || event_date AS status
FROM (SELECT event_date, count(*) FILTER (observed_energy_gj > 0) AS active_gates,
             coalesce(sum(observed_energy_gj) FILTER (observed_energy_gj > 0), 0)::BIGINT AS gj
      FROM daily_flux GROUP BY ALL)
