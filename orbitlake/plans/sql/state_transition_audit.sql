WITH marked AS (
    SELECT *,
           CASE WHEN previous_state = 'SAFE_MODE' THEN ['SAFE_MODE', 'NOMINAL']
                WHEN phase_rad BETWEEN 0.64 * pi() AND 1.36 * pi() THEN ['ECLIPSE']
                WHEN previous_state = 'ECLIPSE' THEN ['NOMINAL']
                WHEN phase_rad < 0.1 OR phase_rad > 2 * pi() - 0.1
                    THEN ['DOWNLINK_PASS', 'SAFE_MODE']
                ELSE ['NOMINAL', 'SAFE_MODE'] END AS fitting,
           list_min([abs(phase_rad - e) FOR e IN [0.1, 0.64 * pi(), 1.36 * pi(), 2 * pi() - 0.1]])
               AS edge_distance
    FROM state_pairs
)
SELECT satellite_id, previous_state, state, count(*) AS pairs,
       previous_state || '>' || state NOT IN (
           'ECLIPSE>SAFE_MODE', 'ECLIPSE>DOWNLINK_PASS',
           'SAFE_MODE>ECLIPSE', 'SAFE_MODE>DOWNLINK_PASS') AS legal,
       count(*) FILTER (edge_distance > 0.000001 AND NOT list_contains(fitting, state)) AS misfits
FROM marked
GROUP BY satellite_id, previous_state, state
