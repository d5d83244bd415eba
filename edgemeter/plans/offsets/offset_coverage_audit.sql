WITH covered AS (
    SELECT l.topic, l.partition_num, msg_offset, count(attempt_id) AS times_covered
    FROM access_log l
    LEFT JOIN batch_ranges r ON l.topic = r.topic AND l.partition_num = r.partition_num
                            AND msg_offset >= from_offset AND msg_offset < until_offset
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY topic, partition_num ORDER BY msg_offset)
            - row_number() OVER (PARTITION BY topic, partition_num, times_covered ORDER BY msg_offset)
              AS run
    FROM covered
)
SELECT topic, partition_num, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       times_covered, count(*) AS messages
FROM runs
GROUP BY topic, partition_num, times_covered, run
