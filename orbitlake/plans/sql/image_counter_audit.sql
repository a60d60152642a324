WITH counters AS (
    SELECT satellite_id, micros, min(image_count)::BIGINT AS counter,
           min(downlink_count) AS reported
    FROM decoded_packets
    GROUP BY satellite_id, micros
    HAVING counter IS NOT NULL
), counted AS (
    SELECT *, coalesce(state = 'NOMINAL' AND list_contains(apids, 101), false)::INT AS captures
    FROM merged_messages JOIN counters USING (satellite_id, micros)
), checks AS (
    SELECT satellite_id, timestamp_utc, 'counter_step' AS rule,
           CASE WHEN micros - lag(micros) OVER w <= 60e6
                THEN lag(counter + captures) OVER w END AS expected,
           counter AS observed
    FROM counted
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
    UNION ALL
    SELECT satellite_id, timestamp_utc, 'downlink_count', counter, reported FROM counted
)
SELECT * FROM checks WHERE expected <> observed
