WITH samples AS (
    SELECT DISTINCT satellite_id, day, micros, cds_day, cds_ms,
           epoch_ms(TIMESTAMP '2000-01-01 12:00:00') + cds_day::BIGINT * 86400000 + cds_ms
               - epoch_ms(date_trunc('millisecond', timestamp_utc)) AS skew
    FROM stored_packets
    WHERE cds_day IS NOT NULL AND cds_ms IS NOT NULL
)
SELECT satellite_id, day, count(*) AS samples, count(*) FILTER (skew <> 0) AS skewed,
       min(skew) AS min_skew_ms, max(skew) AS max_skew_ms
FROM samples
GROUP BY satellite_id, day
