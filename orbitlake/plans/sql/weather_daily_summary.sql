WITH merged AS (
    SELECT lat, long, make_timestamp(epoch_us(datetime))::DATE AS day,
           min(temp) FILTER (isfinite(temp)) AS temp,
           min(precip) FILTER (isfinite(precip)) AS precip,
           min(wind_speed) FILTER (isfinite(wind_speed)) AS wind_speed,
           nullif(lower(trim(min(cloud_coverage), ' ')), '') AS label
    FROM weather_readings
    WHERE datetime IS NOT NULL AND isfinite(lat) AND isfinite(long)
    GROUP BY lat, long, datetime
), voted AS (
    SELECT *, count(label) OVER (PARTITION BY lat, long, day, label) AS votes FROM merged
)
SELECT lat, long, day, count(*) AS readings,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp,
       sum(precip) AS total_precip, max(wind_speed) AS max_wind_speed,
       first(label ORDER BY votes DESC, label) AS sky
FROM voted
GROUP BY lat, long, day
