WITH points AS (
    SELECT satellite_id, micros, micros // 1000000 AS second, 6371 + altitude_km AS r,
           r * cos(radians(latitude_deg)) * cos(radians(longitude_deg)) AS x,
           r * cos(radians(latitude_deg)) * sin(radians(longitude_deg)) AS y,
           r * sin(radians(latitude_deg)) AS z
    FROM merged_messages
    WHERE x IS NOT NULL
), pairs AS (
    SELECT a.satellite_id AS satellite_a, b.satellite_id AS satellite_b,
           make_timestamp(least(a.micros, b.micros)) AS earlier,
           sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) AS distance
    FROM (SELECT *, second + unnest([-1, 0, 1]) AS near_second FROM points) a
    JOIN points b ON a.near_second = b.second
    WHERE a.satellite_id < b.satellite_id AND abs(a.micros - b.micros) <= 1000000
)
SELECT satellite_a, satellite_b, earlier::DATE AS day, count(*) AS encounters,
       min(earlier) AS first_time, min(distance) AS closest_km
FROM pairs
WHERE distance <= 25
GROUP BY ALL
