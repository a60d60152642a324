WITH imaging AS (
    SELECT DISTINCT satellite_id, timestamp_utc, micros, state
    FROM flat_telemetry
    WHERE list_contains(apids, 101)
)
SELECT c.satellite_id, c.timestamp_utc AS capture_time, d.timestamp_utc AS downlink_time,
       (d.micros - c.micros) / 1e6 AS wait_s,
       row_number() OVER (PARTITION BY c.satellite_id, d.micros ORDER BY c.micros) AS queue_place
FROM (FROM imaging WHERE state = 'NOMINAL') c
ASOF LEFT JOIN (FROM imaging WHERE state = 'DOWNLINK_PASS') d
    ON c.satellite_id = d.satellite_id AND c.micros < d.micros
