WITH kept AS (
    SELECT satellite_id, make_timestamp(epoch_us(timestamp_utc)) AS timestamp_utc,
           list_sum([octet_length(packet.raw_data) FOR packet IN payload_packets]) AS size
    FROM satellite_telemetry
    UNION ALL
    SELECT satellite_id, timestamp_utc, length(regexp_replace(packets_hex, '[,-]', '', 'g')) // 2
    FROM stored_messages
)
SELECT if(timestamp_utc < '2026-04-01', 'archive', 'bronze') AS tier, satellite_id,
       timestamp_utc::DATE AS day, count(*) AS stored_rows,
       min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time,
       coalesce(sum(size), 0)::BIGINT AS packet_bytes
FROM kept
GROUP BY ALL
