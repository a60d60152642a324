WITH packets AS (
    SELECT satellite_id, apid, micros, day, sequence_count, bool_or(status = 'ok') AS intact
    FROM stored_packets
    WHERE apid IS NOT NULL AND sequence_count IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, (sequence_count::BIGINT - lag(sequence_count) OVER (
        PARTITION BY satellite_id, apid ORDER BY micros, sequence_count)) & 16383 AS step
    FROM packets
)
SELECT satellite_id, apid, day, count(*) AS received, count(*) FILTER (NOT intact) AS damaged,
       coalesce(sum(step - 1) FILTER (step BETWEEN 2 AND 8192), 0)::BIGINT AS missing,
       count(*) FILTER (step > 8192) AS resets,
       missing / (received + missing) AS loss_ratio
FROM steps
GROUP BY satellite_id, apid, day
