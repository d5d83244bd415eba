SELECT topic, partition_num, position AS resume_offset,
       min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS end_offset,
       CASE WHEN position IS NOT NULL THEN count(*) FILTER (msg_offset >= position) END
           AS pending_messages,
       CASE WHEN position IS NULL THEN 'unassigned'
            WHEN earliest_offset IS NULL THEN 'idle'
            WHEN position < earliest_offset THEN 'expired'
            WHEN position > end_offset THEN 'ahead'
            ELSE 'ready' END AS state
FROM access_log FULL JOIN positions USING (topic, partition_num)
GROUP BY topic, partition_num, position
