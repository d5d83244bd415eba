WITH ranges AS (
    SELECT topic, partition_num,
           make_timestamp((floor(arrived_second / 10)::BIGINT + 1) * 10000000)::VARCHAR AS batch_time,
           min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset, count(*) AS messages
    FROM log_lines GROUP BY ALL
)
SELECT *, CASE sign(from_offset - lag(until_offset) OVER in_order)
              WHEN 0 THEN 'contiguous' WHEN 1 THEN 'gap' WHEN -1 THEN 'overlap'
              ELSE 'first' END AS continuity
FROM ranges
WINDOW in_order AS (PARTITION BY topic, partition_num ORDER BY batch_time)
