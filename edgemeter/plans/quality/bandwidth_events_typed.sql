SELECT topic, partition_num, msg_offset, r.verdict, e.uuid, e.sp, e.bandwidth, e.location
FROM reports r LEFT JOIN feed_events e USING (topic, partition_num, msg_offset)
