SELECT satellite_id, day, count(*) AS messages,
       count(*) FILTER (state = 'NOMINAL') AS nominal,
       count(*) FILTER (state = 'ECLIPSE') AS eclipse,
       count(*) FILTER (state = 'SAFE_MODE') AS safe_mode,
       count(*) FILTER (state = 'DOWNLINK_PASS') AS downlink,
       messages - nominal - eclipse - safe_mode - downlink AS other,
       min(battery_v) AS min_battery_v, avg(battery_v) AS mean_battery_v,
       arg_max(battery_v, micros) AS last_battery_v,
       min(cpu_temp_c) AS min_cpu_temp_c, max(cpu_temp_c) AS max_cpu_temp_c
FROM merged_messages
GROUP BY satellite_id, day
