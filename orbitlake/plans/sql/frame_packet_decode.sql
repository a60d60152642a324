SELECT topic, frame_partition, frame_offset, packet_index, satellite_id, timestamp_utc,
       apid, sequence_count, packet_type, cds_day, cds_ms, raw_hex
FROM frame_packets
