WITH taken AS (
    SELECT DISTINCT satellite_id, micros, latitude_deg, longitude_deg, science_value AS v
    FROM decoded_packets
    WHERE science_value BETWEEN 0.1 AND 100
      AND latitude_deg BETWEEN -90 AND 90 AND longitude_deg BETWEEN -180 AND 180
)
SELECT (5 * floor(latitude_deg / 5))::INT AS cell_lat,
       (5 * floor(longitude_deg / 5))::INT AS cell_lon,
       count(*) AS samples, count(DISTINCT satellite_id) AS satellites,
       avg(v) AS mean_value, min(v) AS min_value, max(v) AS max_value
FROM taken
GROUP BY cell_lat, cell_lon
