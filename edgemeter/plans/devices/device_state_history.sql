WITH flagged AS (
    SELECT *, lag([sp, location]) OVER arrival IS DISTINCT FROM [sp, location] AS opens
    FROM feed_events WHERE uuid IS NOT NULL
    WINDOW arrival AS (PARTITION BY uuid ORDER BY arrived_us, topic, partition_num, msg_offset)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER arrival)::BIGINT AS version_no FROM flagged
    WINDOW arrival AS (PARTITION BY uuid ORDER BY arrived_us, topic, partition_num, msg_offset)
)
SELECT uuid, version_no, sp, location, floor(min(arrived_us) / 1000)::BIGINT AS valid_from_ms,
       lead(valid_from_ms) OVER (PARTITION BY uuid ORDER BY version_no) AS valid_to_ms,
       count(*) AS events, avg(bandwidth) AS mean_bandwidth
FROM numbered
GROUP BY uuid, version_no, sp, location
