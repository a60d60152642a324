SELECT satellite_id, timestamp_utc, packet_index, apid, kind,
       image_count, downlink_count, target, science_value
FROM decoded_packets
