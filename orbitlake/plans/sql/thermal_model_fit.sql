WITH sensors AS (
    SELECT satellite_id, micros, state, coalesce(tick_interval_s, 1) AS tick,
           unnest(['cpu', 'battery', 'structure']) AS sensor,
           unnest([cpu_temp_c, battery_temp_c, structure_temp_c]) AS y
    FROM merged_messages LEFT JOIN satellite_fleet USING (satellite_id)
), steps AS (
    SELECT state, sensor, tick, y, lag(y) OVER w AS x
    FROM sensors
    WINDOW w AS (PARTITION BY satellite_id, sensor ORDER BY micros)
    QUALIFY micros - lag(micros) OVER w <= 60e6 AND y - x IS NOT NULL
        AND state IN ('NOMINAL', 'ECLIPSE', 'SAFE_MODE', 'DOWNLINK_PASS')
), normal_equations AS (
    SELECT state, sensor, count(*) >= 10 AND min(x) < max(x) AS solvable,
           fsum(tick * tick) AS s, fsum(tick * tick * x) AS sx, fsum(tick * tick * x * x) AS sxx,
           fsum(tick * (y - x)) AS sd, fsum(tick * x * (y - x)) AS sxd,
           CASE WHEN solvable THEN (sx * sd - s * sxd) / (s * sxx - sx * sx) END AS rate,
           (sd + rate * sx) / s AS a
    FROM steps
    GROUP BY state, sensor
)
SELECT state, sensor, count(*) AS pairs, rate,
       CASE WHEN abs(rate) > 1e-12 THEN a / rate END AS target_c,
       sqrt(avg((y - x - (a - rate * x) * tick) ** 2)) AS rmse_c
FROM steps JOIN normal_equations USING (state, sensor)
GROUP BY state, sensor, a, rate
