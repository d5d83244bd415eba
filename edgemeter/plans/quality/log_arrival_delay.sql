WITH delays AS (
    SELECT node_tag, arrival_date, count(*) AS n, count(*) FILTER (delay < 0) AS early_records,
           count(*) FILTER (delay > 300) AS late_records, list(delay ORDER BY delay) AS sorted
    FROM (SELECT *, arrived_second - floor(msec)::BIGINT AS delay FROM records WHERE msec > 0)
    GROUP BY ALL
)
SELECT node_tag, arrival_date, n AS records, early_records, late_records,
       sorted[ceil(50 * n / 100)::INT] AS p50_delay, sorted[ceil(95 * n / 100)::INT] AS p95_delay,
       sorted[ceil(99 * n / 100)::INT] AS p99_delay, sorted[n] AS max_delay
FROM delays
