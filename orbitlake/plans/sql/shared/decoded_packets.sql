-- The intact packets with the values in their user data.
WITH contents AS (
    SELECT *,
           CASE WHEN apid = 100 AND size = 14 THEN ('0x' || user_data_hex)::INT END AS image_count,
           CASE WHEN apid = 101 THEN try(decode(unhex(user_data_hex))) END AS text,
           CASE WHEN regexp_full_match(text, 'DOWNLINK:[0-9]{1,18}')
                THEN text[10:]::BIGINT END AS downlink_count,
           CASE WHEN text <> '' AND NOT starts_with(text, 'DOWNLINK:') THEN text END AS target,
           CASE WHEN apid = 102 AND size = 16 THEN ('0x' || user_data_hex)::BIGINT END AS bits,
           (bits >> 23) & 255 AS exponent,
           CASE WHEN bits >> 31 = 1 THEN -1 ELSE 1 END * CASE
               WHEN exponent = 0 THEN (bits & 8388607) * pow(2, -149)
               WHEN exponent < 255 THEN (1 + (bits & 8388607) / 8388608) * pow(2, exponent - 127)
           END AS science_value
    FROM stored_packets
    WHERE status = 'ok'
)
SELECT *, CASE WHEN image_count IS NOT NULL THEN 'housekeeping'
               WHEN downlink_count IS NOT NULL THEN 'downlink'
               WHEN target IS NOT NULL THEN 'capture'
               WHEN science_value IS NOT NULL THEN 'science'
               ELSE 'undecodable' END AS kind
FROM contents
