WITH kept AS (
    SELECT satellite_id, (micros - lag(micros) OVER w) / 1e6 AS gap_s,
           cos(radians(latitude_deg)) * sin(radians(longitude_deg)) * sin(phase_rad) AS x,
           sin(radians(latitude_deg)) * sin(phase_rad) AS y,
           (phase_rad - lag(phase_rad) OVER w) % (2 * pi()) AS turned,
           CASE WHEN gap_s <= 60
                THEN CASE WHEN turned < 0 THEN turned + 2 * pi() ELSE turned END / gap_s
           END AS speed
    FROM merged_messages
    WHERE latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL AND phase_rad IS NOT NULL
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
)
SELECT satellite_id, count(*) AS messages,
       CASE WHEN sum(x) <> 0 OR sum(y) <> 0 THEN degrees(atan2(sum(y), sum(x))) END
           AS inclination_deg,
       2 * pi() / nullif(list(speed ORDER BY speed NULLS LAST)[(count(speed) + 1) // 2], 0)
           AS period_s
FROM kept
GROUP BY satellite_id
HAVING messages >= 10
