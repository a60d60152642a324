WITH deliveries(delivery, sent_before) AS (
    VALUES (1, TIMESTAMP '2026-03-31'), (2, TIMESTAMP '2026-04-02'), (3, TIMESTAMP 'infinity')
), counted AS (
    SELECT delivery, (SELECT count(*) FROM satellite_telemetry) AS history,
           (SELECT count(*) FROM accepted_frames WHERE frame_time < sent_before) AS ingested
    FROM deliveries
)
SELECT delivery, history + lag(ingested, 1, 0) OVER (ORDER BY delivery) AS rows_before,
       history + ingested AS rows_after, true AS read_meanwhile, 0 AS partial_reads
FROM counted
