SELECT satellite_id, apid, packet_time::DATE AS day, count(*) AS packets,
       sum(size)::BIGINT AS bundle_bytes,
       min(packet_time) AS first_time, max(packet_time) AS last_time,
       upper(sha256(unhex(string_agg(digits, '' ORDER BY packet_time, digits)))) AS checksum
FROM (SELECT DISTINCT satellite_id, apid, packet_time, size, digits FROM stored_packets
      WHERE status = 'ok')
GROUP BY ALL
