WITH marked AS (
    SELECT m.*, p.battery_v_per_s, coalesce(f.tick_interval_s, 1) AS tick,
           abs(m.solar_w - p.solar_w) > p.solar_spread_w + 0.05
               OR abs(m.consumption_w - p.consumption_w) > 0.05 AS astray,
           coalesce(micros - lag(micros) OVER w > 60e6 OR state <> lag(state) OVER w, true) AS opens
    FROM merged_messages m
    JOIN state_profiles p USING (state)
    LEFT JOIN satellite_fleet f USING (satellite_id)
    WHERE m.battery_v IS NOT NULL AND m.solar_w IS NOT NULL AND m.consumption_w IS NOT NULL
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY satellite_id ORDER BY micros) AS run
    FROM marked
)
SELECT satellite_id, min(timestamp_utc) AS start_time, state, count(*) AS messages,
       count(*) FILTER (astray) AS off_profile,
       sum((solar_w - consumption_w) * tick / 3600) AS net_wh,
       arg_min(battery_v, micros) AS first_v, arg_max(battery_v, micros) AS last_v,
       least(32, greatest(22, first_v + battery_v_per_s * tick * (messages - 1))) AS expected_v,
       round(abs(last_v - expected_v), 6) > 0.11 AS voltage_off
FROM numbered
GROUP BY satellite_id, run, state, tick, battery_v_per_s
