WITH marked AS (
    SELECT *, previous_state IN ('NOMINAL', 'DOWNLINK_PASS') AND state <> 'ECLIPSE' AS at_risk
    FROM state_pairs LEFT JOIN satellite_fleet USING (satellite_id)
)
SELECT satellite_id, count(*) FILTER (at_risk) AS exposed,
       count(*) FILTER (at_risk AND state = 'SAFE_MODE') AS entries,
       exposed * coalesce(anomaly_probability, 0.005) AS expected_entries,
       coalesce(sum(span) FILTER (previous_state = 'SAFE_MODE'), 0) / 1e6 AS safe_s,
       coalesce(sum(span) FILTER (previous_state <> 'SAFE_MODE'), 0) / 1e6 AS working_s,
       working_s / (working_s + safe_s) AS availability,
       working_s / nullif(entries, 0) AS mtbf_s
FROM marked
GROUP BY satellite_id, anomaly_probability
