WITH marked AS (
    SELECT satellite_id, timestamp_utc, micros, coalesce(bool_or(
        len([p FOR p IN payload_packets IF p.apid = 100 AND p.sequence_count = 0]) > 0
        AND abs(phase_rad - (2 * pi() * coalesce(tick_interval_s, 1) / coalesce(period_s, 5760))
                            % (2 * pi())) <= 0.000001
    ), false) AS opens
    FROM flat_telemetry LEFT JOIN satellite_fleet USING (satellite_id)
    GROUP BY ALL
), numbered AS (
    SELECT *, sum(opens::INT) OVER w AS run, lag(timestamp_utc) OVER w AS previous_time
    FROM marked
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
)
SELECT satellite_id, min(timestamp_utc) AS restart_time,
       max(previous_time) FILTER (opens) AS last_heard,
       count(*) AS run_messages, max(timestamp_utc) AS run_end
FROM numbered
WHERE run > 0
GROUP BY satellite_id, run
