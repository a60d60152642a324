WITH captures AS (
    SELECT DISTINCT target, satellite_id, timestamp_utc, micros, day
    FROM decoded_packets
    WHERE kind = 'capture'
), waits AS (
    SELECT *, micros - max(micros) OVER (
        PARTITION BY target ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS waited
    FROM captures
)
SELECT target, day, count(*) AS captures, count(DISTINCT satellite_id) AS satellites,
       max(timestamp_utc) AS last_capture, max(waited) / 1e6 AS max_wait_s
FROM waits
GROUP BY target, day
