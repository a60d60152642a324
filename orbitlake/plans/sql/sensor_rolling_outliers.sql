SELECT satellite_id, timestamp_utc, reading, observed, count(*) OVER w AS baseline_count,
       observed - avg(observed) OVER w AS deviation,
       4 * stddev_pop(observed) OVER w + 0.3 AS allowed
FROM merged_messages UNPIVOT (observed FOR reading IN (battery_v, cpu_temp_c))
WINDOW w AS (
    PARTITION BY satellite_id, reading ORDER BY micros
    RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 8 AND abs(deviation) - allowed > 1e-11
