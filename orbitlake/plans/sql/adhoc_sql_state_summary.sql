SELECT day, state, count(*) AS stored_rows, count(DISTINCT satellite_id) AS satellites,
       count(*) FILTER (isfinite(battery_v) AND battery_v < 24) AS low_battery_rows,
       max(cpu_temp_c) FILTER (isfinite(cpu_temp_c)) AS max_cpu_temp_c,
       sum(len(apids))::BIGINT AS packets
FROM flat_telemetry
GROUP BY day, state
