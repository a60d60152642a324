-- Consecutive messages in known states, at most a minute apart.
SELECT satellite_id, state, phase_rad,
       lag(state) OVER w AS previous_state, micros - lag(micros) OVER w AS span
FROM merged_messages
WHERE state IN ('NOMINAL', 'ECLIPSE', 'SAFE_MODE', 'DOWNLINK_PASS')
WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
QUALIFY span <= 60e6
