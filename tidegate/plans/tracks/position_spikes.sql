-- Reports too far from both neighbours, which are close enough to each other.
-- uses: clean_reports
SELECT gate, mmsi, observed_at,
       120 * degrees(asin(list_distance(place, lag(place) OVER track) / 2))
           / (t - lag(t) OVER track) * 3600 AS knots_in,
       120 * degrees(asin(list_distance(place, lead(place) OVER track) / 2))
           / (lead(t) OVER track - t) * 3600 AS knots_out
FROM clean_reports
WINDOW track AS (PARTITION BY gate, mmsi ORDER BY t)
QUALIFY knots_in > 50 AND knots_out > 50
    AND 120 * degrees(asin(list_distance(lag(place) OVER track, lead(place) OVER track) / 2))
        <= 50 * (lead(t) OVER track - lag(t) OVER track) / 3600
