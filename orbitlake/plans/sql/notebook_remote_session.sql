WITH known AS (
    SELECT *, lag(state) OVER w AS state_before, lag(timestamp_utc) OVER w AS time_before
    FROM merged_messages
    WHERE state IS NOT NULL
    WINDOW w AS (PARTITION BY satellite_id ORDER BY timestamp_utc)
), counted AS (
    SELECT epoch_us(datetime) AS micros, 1 AS reading
    FROM (FROM weather_readings UNION ALL FROM weather_batch)
    UNION ALL BY NAME
    SELECT epoch_us(timestamp_utc) AS micros, 1 AS stored,
           if(isfinite(power.battery_v) AND power.battery_v < 24, 1, NULL) AS low
    FROM satellite_telemetry
    UNION ALL BY NAME
    SELECT epoch_us(timestamp_utc) AS micros, 1 AS episode
    FROM known
    WHERE state IS DISTINCT FROM state_before OR timestamp_utc - time_before > INTERVAL 60 SECONDS
)
SELECT make_timestamp(micros)::DATE AS day, count(reading) AS weather_readings,
       count(stored) AS stored_rows, count(low) AS low_battery_rows, count(episode) AS episodes
FROM counted
GROUP BY ALL
