WITH messages AS (
    SELECT 'access_log' AS source_table, topic, partition_num, msg_offset, l.arrived_us,
           floor(l.arrived_second / 10)::BIGINT * 10 AS batch,
           l.payload IS NULL OR (field_count = 39 AND r.payload IS NULL) AS fatal
    FROM log_lines l LEFT JOIN records r USING (topic, partition_num, msg_offset)
    UNION ALL
    SELECT 'bandwidth_feed', topic, partition_num, msg_offset, arrived_us,
           floor(arrived_second / 60)::BIGINT * 60, verdict <> 'ok'
    FROM reports
)
SELECT source_table, topic, make_timestamp(batch * 1000000)::VARCHAR AS batch_start,
       count(*) AS messages, count(*) FILTER (fatal) AS fatal_messages,
       first(partition_num ORDER BY arrived_us, partition_num, msg_offset) FILTER (fatal)
           AS first_partition,
       first(msg_offset ORDER BY arrived_us, partition_num, msg_offset) FILTER (fatal)
           AS first_offset
FROM messages
GROUP BY ALL
HAVING bool_or(fatal)
