SELECT table_name, instant::DATE AS day, count(*) AS stored_rows,
       min(instant) AS first_time, max(instant) AS last_time
FROM (
    SELECT 'bronze.satellite_telemetry' AS table_name, timestamp_utc AS instant FROM flat_telemetry
    UNION ALL
    SELECT 'climate.weather', make_timestamp(epoch_us(datetime)) FROM weather_readings
)
GROUP BY table_name, day
