WITH usable AS (
    SELECT *, coalesce(max(sequence_count::BIGINT) OVER (PARTITION BY satellite_id, apid) + 1, 0)
                  AS next_count
    FROM packet_inputs
    WHERE satellite_id IS NOT NULL AND apid IS NOT NULL AND ts IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY satellite_id, apid ORDER BY ts, user_data NULLS FIRST) - 1 AS ordinal
    FROM usable
    WHERE sequence_count IS NULL
)
SELECT satellite_id, apid, ordinal, ((next_count + ordinal) & 16383)::INT AS sequence_count,
       make_timestamp(epoch_us(ts)) AS ts, hex(user_data) AS user_data_hex
FROM placed
