WITH marked AS (
    SELECT *, coalesce(micros - lag(micros) OVER w <= 60e6, false) AS preceded,
           coalesce(lead(micros) OVER w - micros <= 60e6, false) AS followed,
           NOT preceded OR state <> lag(state) OVER w AS opens
    FROM merged_messages
    WHERE state IS NOT NULL
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY satellite_id ORDER BY micros) AS run
    FROM marked
)
SELECT satellite_id, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time, state,
       count(*) AS messages, bool_and(preceded AND followed) AS complete,
       state = 'SAFE_MODE' AND messages > 30 AS overrun
FROM numbered
GROUP BY satellite_id, run, state
