WITH newest AS (
    SELECT satellite_id, micros, phase_rad, coalesce(period_s, 5760) AS period_s
    FROM flat_telemetry LEFT JOIN satellite_fleet USING (satellite_id)
    WHERE phase_rad BETWEEN 0 AND 2 * pi()
    QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY micros DESC, phase_rad) = 1
), arcs AS (
    SELECT *, unnest(['eclipse', 'downlink']) AS zone,
           unnest([0.64 * pi(), 2 * pi() - 0.1]) - phase_rad AS apart,
           unnest([1.36 * pi() - 0.64 * pi(), (0.1 + 2 * pi()) - (2 * pi() - 0.1)]) AS arc
    FROM newest
), wrapped AS (
    SELECT *, CASE WHEN apart < 0 THEN apart + 2 * pi() ELSE apart END AS ahead FROM arcs
)
SELECT satellite_id, make_timestamp(micros) AS last_heard, zone,
       make_timestamp(micros + floor(ahead / (2 * pi()) * period_s * 1e6)::BIGINT) AS enters_at,
       make_timestamp(micros + floor((ahead + arc) / (2 * pi()) * period_s * 1e6)::BIGINT)
           AS leaves_at
FROM wrapped
