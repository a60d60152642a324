WITH located AS (
    SELECT epoch_us(timestamp_utc) AS micros, orbital.latitude_deg AS latitude, satellite_id,
           NULL AS temp
    FROM satellite_telemetry
    UNION ALL
    SELECT epoch_us(datetime), lat, NULL, temp
    FROM (FROM weather_readings UNION ALL FROM weather_batch)
)
SELECT make_timestamp(micros)::DATE AS day, (floor(latitude / 10) * 10)::INT AS band,
       count(satellite_id) AS telemetry_rows, count(DISTINCT satellite_id) AS satellites,
       count(*) - count(satellite_id) AS weather_rows,
       avg(temp) FILTER (isfinite(temp)) AS mean_temp
FROM located
WHERE make_timestamp(micros) >= '2026-03-25 06:00' AND make_timestamp(micros) < '2026-04-01 18:00'
  AND abs(latitude) <= 90
GROUP BY ALL
