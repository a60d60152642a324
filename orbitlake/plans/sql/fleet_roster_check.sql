WITH reporting AS (
    SELECT satellite_id,
           first(satellite_name ORDER BY micros DESC, satellite_name)
               FILTER (satellite_name IS NOT NULL) AS reported_name,
           count(DISTINCT micros) AS times,
           min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen
    FROM flat_telemetry
    GROUP BY satellite_id
)
SELECT satellite_id, satellite_name AS fleet_name, reported_name, coalesce(times, 0) AS messages,
       first_seen, last_seen,
       CASE WHEN fleet_name IS NULL THEN 'unlisted'
            WHEN times IS NULL THEN 'silent'
            WHEN reported_name <> fleet_name THEN 'renamed'
            ELSE 'ok' END AS status
FROM satellite_fleet FULL JOIN reporting USING (satellite_id)
