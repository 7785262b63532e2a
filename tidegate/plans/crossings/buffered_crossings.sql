-- Side changes among the reports more than a quarter mile from the line.
-- uses: clean_reports
SELECT gate, mmsi, observed_at AS crossed_at, lag(observed_at) OVER track AS previous_at, side AS direction,
       side = laden_direction AS laden, vessel_class, capacity_dwt
FROM clean_reports WHERE abs(d) > 0.25
WINDOW track AS (PARTITION BY gate, mmsi ORDER BY t)
QUALIFY side <> lag(side) OVER track
