-- Arrivals after which a gate was silent for more than three hours.
SELECT gate, last_heard_at, resumed_at, silence // 1000000 AS silent_seconds
FROM (SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM telemetry))) - epoch_us(last_heard_at)
                    AS silence
      FROM (SELECT gate, received_at AS last_heard_at,
                   lead(received_at) OVER (PARTITION BY gate ORDER BY received_at) AS resumed_at
            FROM telemetry SEMI JOIN gates USING (gate)))
WHERE silence > 3 * 3600e6
