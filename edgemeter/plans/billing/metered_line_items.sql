SELECT topic, partition_num, msg_offset, sp_channel, node_tag, record_time,
       request_method, host, path, segment_bytes_sent AS segment_bytes,
       CASE WHEN segment_type = 2 THEN request_length ELSE 0 END AS request_bytes, traffic
FROM metered
