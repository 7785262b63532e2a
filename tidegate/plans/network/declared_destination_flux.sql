-- Weekly laden flux by the destination that each ship had named in the seven days before.
-- uses: crossing_events
WITH declared AS (
    SELECT mmsi, reported_at, max(port_name) AS named_port
    FROM (SELECT *, upper(trim(destination, '@ ')) AS spelling FROM vessel_metadata)
    LEFT JOIN (SELECT upper(trim(ports.port_name, '@ ')) AS spelling, min(ports.port_name) AS port_name
               FROM ports GROUP BY 1) USING (spelling)
    WHERE spelling != '' GROUP BY ALL),
bound AS (
    SELECT e.*, named_port, epoch_us(e.timestamp) - epoch_us(d.reported_at) <= 7 * 86400e6 AS recent
    FROM crossing_events e ASOF LEFT JOIN declared d ON e.mmsi = d.mmsi AND e.timestamp >= d.reported_at
    WHERE laden)
SELECT date_trunc('week', event_date)::DATE AS week_start, gate,
       if(recent, if(named_port IS NULL, 'unrecognised', 'port'), 'undeclared') AS destination,
       if(recent, named_port, NULL) AS port_name, count(*) AS laden_crossings,
       coalesce(sum(capacity_dwt), 0)::BIGINT AS laden_capacity_dwt, coalesce(sum(energy_gj), 0)::DOUBLE AS energy_gj
FROM bound GROUP BY ALL
