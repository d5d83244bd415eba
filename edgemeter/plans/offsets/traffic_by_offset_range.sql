WITH lines AS (
    SELECT topic, partition_num, msg_offset, traffic
    FROM access_log LEFT JOIN metered USING (topic, partition_num, msg_offset)
)
SELECT attempt_id, r.topic, r.partition_num, count(msg_offset) AS messages,
       count(l.traffic) AS metered_records, coalesce(sum(l.traffic), 0) AS traffic,
       greatest(until_offset - from_offset, 0) - messages AS absent_offsets
FROM batch_ranges r
LEFT JOIN lines l ON l.topic = r.topic AND l.partition_num = r.partition_num
                 AND msg_offset >= from_offset AND msg_offset < until_offset
GROUP BY attempt_id, r.topic, r.partition_num, from_offset, until_offset
