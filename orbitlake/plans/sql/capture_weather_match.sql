WITH captures AS (
    FROM flat_telemetry
    WHERE state = 'NOMINAL' AND list_contains(apids, 101)
      AND isfinite(latitude_deg) AND isfinite(longitude_deg)
    QUALIFY row_number() OVER (
        PARTITION BY satellite_id, micros ORDER BY latitude_deg, longitude_deg) = 1
), reports AS (
    SELECT *, epoch_us(datetime) AS reported
    FROM weather_readings
    WHERE cloud_coverage IS NOT NULL AND isfinite(lat) AND isfinite(long)
)
SELECT satellite_id, timestamp_utc, make_timestamp(reported) AS weather_time,
       lat AS station_lat, long AS station_long, cloud_coverage
FROM captures
LEFT JOIN reports
    ON floor(latitude_deg / 10) = floor(lat / 10) AND floor(longitude_deg / 10) = floor(long / 10)
   AND reported BETWEEN micros - 43200000000 AND micros
QUALIFY row_number() OVER (
    PARTITION BY satellite_id, micros ORDER BY reported DESC, lat, long, cloud_coverage) = 1
