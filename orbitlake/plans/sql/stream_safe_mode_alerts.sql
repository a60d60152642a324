WITH used AS (
    SELECT satellite_id, timestamp_utc, state = 'SAFE_MODE' AS safe
    FROM accepted_frames
    WHERE state IN ('NOMINAL', 'ECLIPSE', 'SAFE_MODE', 'DOWNLINK_PASS')
    QUALIFY coalesce(timestamp_utc > max(timestamp_utc) OVER (
        PARTITION BY satellite_id ORDER BY arrival
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), marked AS (
    SELECT *, NOT lag(safe, 1, false) OVER w AS opens
    FROM used
    WINDOW w AS (PARTITION BY satellite_id ORDER BY timestamp_utc)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY satellite_id ORDER BY timestamp_utc) AS run
    FROM marked
), counted AS (
    SELECT *, min(timestamp_utc) OVER w AS entered_at, count(*) FILTER (safe) OVER w AS so_far
    FROM numbered
    WINDOW w AS (PARTITION BY satellite_id, run ORDER BY timestamp_utc)
)
SELECT satellite_id, timestamp_utc,
       CASE WHEN NOT safe THEN 'recovered' WHEN so_far = 1 THEN 'entered' ELSE 'overrun' END
           AS alert,
       entered_at, so_far AS safe_messages
FROM counted
WHERE CASE WHEN safe THEN so_far IN (1, 31) ELSE so_far > 0 END
