WITH marked AS (
    SELECT *, timestamp_utc < max(timestamp_utc) OVER (
        PARTITION BY satellite_id, apid ORDER BY arrival, packet_index) AS late
    FROM frame_packets
    WHERE apid IS NOT NULL AND sequence_count IS NOT NULL
), steps AS (
    SELECT *, last_value(CASE WHEN NOT late THEN sequence_count END IGNORE NULLS) OVER (
               PARTITION BY satellite_id, apid ORDER BY arrival, packet_index
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_count,
           (sequence_count::BIGINT - previous_count) & 16383 AS step
    FROM marked
)
SELECT topic, frame_partition, frame_offset, packet_index, satellite_id, apid, timestamp_utc,
       sequence_count, previous_count,
       CASE WHEN late THEN 'late' WHEN step = 0 THEN 'duplicate'
            WHEN step <= 8192 THEN 'gap' ELSE 'reset' END AS kind,
       CASE WHEN kind = 'gap' THEN step - 1 ELSE 0 END::INT AS missing
FROM steps
WHERE late OR step <> 1
