WITH steps AS (
    SELECT *, lag(sequence_count) OVER (
               PARTITION BY satellite_id, apid ORDER BY micros, packet_index, sequence_count
           ) AS previous_count,
           (sequence_count::BIGINT - previous_count) & 16383 AS step
    FROM stored_packets
    WHERE apid IS NOT NULL AND sequence_count IS NOT NULL
)
SELECT satellite_id, apid, timestamp_utc, sequence_count, previous_count,
       CASE WHEN step = 0 THEN 'duplicate' WHEN step <= 8192 THEN 'gap' ELSE 'reset' END AS kind,
       CASE WHEN kind = 'gap' THEN step - 1 ELSE 0 END::INT AS missing
FROM steps
WHERE step <> 1
