WITH marked AS (
    SELECT m.*, coalesce(tick_interval_s, 1) AS tick,
           coalesce(micros - lag(micros) OVER w > 60e6, true) AS after_gap,
           NOT after_gap AND lag(phase_rad) OVER w - phase_rad > pi() AS wraps,
           after_gap OR wraps AS opens
    FROM merged_messages m LEFT JOIN satellite_fleet USING (satellite_id)
    WHERE phase_rad IS NOT NULL
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY satellite_id ORDER BY micros) AS run
    FROM marked
)
SELECT satellite_id, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time,
       count(*) AS messages,
       bool_or(wraps)
           AND lead(bool_or(wraps), 1, false) OVER (PARTITION BY satellite_id ORDER BY run)
           AS complete,
       sum(coalesce(solar_w, 0) * tick / 3600) AS solar_wh,
       sum(coalesce(consumption_w, 0) * tick / 3600) AS load_wh,
       min(battery_v) AS min_battery_v, max(battery_v) AS max_battery_v,
       min(structure_temp_c) AS min_structure_temp_c, max(structure_temp_c) AS max_structure_temp_c
FROM numbered
GROUP BY satellite_id, run
