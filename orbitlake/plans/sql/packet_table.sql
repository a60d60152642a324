SELECT satellite_id, timestamp_utc, packet_index, status,
       header_apid, header_count, length_field, packet_time, user_data_hex
FROM stored_packets
