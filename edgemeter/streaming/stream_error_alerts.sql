WITH bad AS (
    SELECT node_tag, bucket, count(*) AS served, count(*) FILTER (status BETWEEN 500 AND 599) AS failed,
           bucket - 300 * row_number() OVER (PARTITION BY node_tag ORDER BY bucket) AS run
    FROM requests WHERE msec > 0
    GROUP BY node_tag, bucket
    HAVING served >= 5 AND failed * 5 >= served
)
SELECT node_tag, make_timestamp(min(bucket) * 1000000)::VARCHAR AS started_at,
       make_timestamp((max(bucket) + 300) * 1000000)::VARCHAR AS ended_at,
       sum(served)::BIGINT AS requests, sum(failed)::BIGINT AS errors,
       max(failed / served) AS worst_error_rate
FROM bad
GROUP BY node_tag, run
