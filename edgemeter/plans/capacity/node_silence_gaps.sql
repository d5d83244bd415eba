WITH active AS (
    SELECT node_tag, bucket, sum(traffic) AS traffic_before,
           lead(bucket) OVER (PARTITION BY node_tag ORDER BY bucket) AS resumed
    FROM dated WHERE record_time >= '1971' GROUP BY node_tag, bucket
)
SELECT node_tag, make_timestamp((bucket + 300) * 1000000)::VARCHAR AS silent_from,
       make_timestamp(resumed * 1000000)::VARCHAR AS resumed_at,
       (resumed - bucket) // 300 - 1 AS missing_buckets, traffic_before
FROM active
WHERE missing_buckets >= 6
