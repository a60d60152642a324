SELECT satellite_id, day, count(*) AS stored_rows, max(timestamp_utc) AS last_time,
       sum(len(apids))::BIGINT AS packets,
       coalesce(sum(list_sum([octet_length(p.raw_data) FOR p IN payload_packets])), 0)::BIGINT
           AS packet_bytes,
       count(*) FILTER (payload_packets IS NULL) AS null_lists,
       min(battery_v) FILTER (isfinite(battery_v)) AS min_battery_v
FROM flat_telemetry
GROUP BY satellite_id, day
