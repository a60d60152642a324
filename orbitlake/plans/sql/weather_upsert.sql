WITH winners AS (
    FROM weather_batch
    WHERE datetime IS NOT NULL AND isfinite(lat) AND isfinite(long)
    QUALIFY row_number() OVER (
        PARTITION BY datetime, lat, long
        ORDER BY temp DESC NULLS LAST, precip DESC NULLS LAST, wind_speed DESC NULLS LAST,
                 cloud_coverage DESC NULLS LAST) = 1
)
SELECT * REPLACE (make_timestamp(epoch_us(datetime)) AS datetime)
FROM (
    SELECT *, 'kept' AS origin FROM weather_readings ANTI JOIN winners USING (datetime, lat, long)
    UNION ALL
    SELECT *, 'updated' FROM winners SEMI JOIN weather_readings USING (datetime, lat, long)
    UNION ALL
    SELECT *, 'inserted' FROM winners ANTI JOIN weather_readings USING (datetime, lat, long)
)
