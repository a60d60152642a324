WITH listed AS (
    SELECT *, coalesce(array_to_string([coalesce(a::VARCHAR, '-') FOR a IN apids], ','), '') AS mix
    FROM flat_telemetry
)
SELECT DISTINCT satellite_id, timestamp_utc, state, mix AS apids,
       CASE WHEN state IN ('ECLIPSE', 'SAFE_MODE') THEN 'packets_while_idle'
            WHEN NOT list_contains(listed.apids, 100) THEN 'missing_housekeeping'
            WHEN state = 'DOWNLINK_PASS' AND NOT list_contains(listed.apids, 101)
                THEN 'missing_downlink'
            ELSE 'unexpected_packets' END AS reason
FROM listed
WHERE (state IN ('ECLIPSE', 'SAFE_MODE') AND mix <> '')
   OR (state = 'DOWNLINK_PASS' AND mix <> '100,101')
   OR (state = 'NOMINAL' AND NOT regexp_full_match(mix, '100(,101)?(,102)?'))
