SELECT satellite_id, day, count(*) AS messages,
       count(*) FILTER (phase_rad BETWEEN 0.64 * pi() AND 1.36 * pi()) AS eclipse_messages,
       count(*) FILTER (phase_rad < 0.1 OR phase_rad > 2 * pi() - 0.1) AS downlink_messages,
       eclipse_messages / messages AS eclipse_share,
       downlink_messages / messages AS downlink_share
FROM merged_messages
WHERE phase_rad IS NOT NULL
GROUP BY satellite_id, day
