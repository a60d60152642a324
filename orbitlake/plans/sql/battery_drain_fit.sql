WITH marked AS (
    SELECT *, coalesce(micros - lag(micros) OVER w > 60e6, true) AS opens
    FROM merged_messages
    WHERE state = 'ECLIPSE' AND battery_v > 22.1
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY satellite_id ORDER BY micros) AS run
    FROM marked
), used AS (
    SELECT *, (micros - min(micros) OVER w) / 1e6 AS seconds
    FROM numbered
    WINDOW w AS (PARTITION BY satellite_id, run)
    QUALIFY max(micros) OVER w - min(micros) OVER w >= 300e6
), centred AS (
    SELECT *, seconds - avg(seconds) OVER w AS t, battery_v - avg(battery_v) OVER w AS v
    FROM used
    WINDOW w AS (PARTITION BY satellite_id, run)
)
SELECT satellite_id, count(DISTINCT run) AS eclipses, count(*) AS messages,
       -3600 * sum(t * v) / sum(t * t) AS drain_v_per_h, drain_v_per_h > 2.7 AS weak
FROM centred
GROUP BY satellite_id
