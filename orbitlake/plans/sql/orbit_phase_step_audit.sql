WITH steps AS (
    SELECT satellite_id, timestamp_utc, lag(timestamp_utc) OVER w AS previous_time,
           2 * pi() * coalesce(tick_interval_s, 1) / coalesce(period_s, 5760) AS step,
           phase_rad - lag(phase_rad) OVER w - step AS excess
    FROM merged_messages LEFT JOIN satellite_fleet USING (satellite_id)
    WHERE phase_rad IS NOT NULL
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
    QUALIFY micros - lag(micros) OVER w <= 60e6
)
SELECT satellite_id, timestamp_utc, previous_time,
       ((excess + pi()) % (2 * pi()) + 2 * pi()) % (2 * pi()) - pi() AS residual_rad,
       residual_rad / step AS extra_ticks
FROM steps
WHERE abs(residual_rad) > 0.000002
