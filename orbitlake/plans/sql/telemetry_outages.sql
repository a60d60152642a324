SELECT satellite_id, lag(timestamp_utc) OVER w AS last_heard, timestamp_utc AS next_heard,
       (micros - lag(micros) OVER w) / 1e6 AS gap_s,
       lag(state) OVER w AS state_before, state AS state_after,
       lag(battery_v) OVER w AS battery_before_v, battery_v AS battery_after_v
FROM merged_messages
WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
QUALIFY gap_s > 60
