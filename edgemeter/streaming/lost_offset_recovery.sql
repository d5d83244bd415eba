WITH bounds AS (
    SELECT topic, partition_num, min(msg_offset) AS earliest, max(msg_offset) + 1 AS finish
    FROM access_log GROUP BY ALL
), moved AS (
    SELECT *, CASE WHEN position < earliest THEN earliest WHEN position > finish THEN finish
                   ELSE position END AS resumed
    FROM positions LEFT JOIN bounds USING (topic, partition_num)
), judged AS (
    SELECT *, bool_or(resumed <> position) OVER (PARTITION BY topic) AS refused FROM moved
), billed AS (
    SELECT topic, partition_num, sum(traffic) AS traffic
    FROM metered JOIN moved USING (topic, partition_num) WHERE msg_offset >= resumed GROUP BY ALL
)
SELECT topic, partition_num, position AS start_offset, refused,
       if(refused, position, coalesce(finish, position)) AS first_run_offset,
       resumed - position AS reset_by, coalesce(finish, position) AS final_offset,
       coalesce(traffic, 0)::DECIMAL(38, 0) AS traffic
FROM judged LEFT JOIN billed USING (topic, partition_num)
