SELECT partition_num, min(position) AS from_offset, max(msg_offset) + 1 AS until_offset,
       count(*) AS messages, count(*) FILTER (payload IS NULL) AS null_payloads,
       count(*) FILTER (field_count <> 39) AS wrong_field_counts,
       count(*) FILTER (field_count = 39 AND is_metered IS NULL) AS bad_numbers,
       count(*) FILTER (NOT is_metered) AS unmetered_records,
       count(*) FILTER (is_metered) AS metered_records,
       coalesce(sum(traffic) FILTER (is_metered), 0)::DECIMAL(38, 0) AS traffic,
       max(msg_offset) FILTER (is_metered IS NOT NULL) AS last_record_offset
FROM log_lines
JOIN positions USING (topic, partition_num)
LEFT JOIN (SELECT topic, partition_num, msg_offset, is_metered, traffic FROM records)
    USING (topic, partition_num, msg_offset)
WHERE topic = 'edge_access' AND msg_offset >= position
GROUP BY partition_num
