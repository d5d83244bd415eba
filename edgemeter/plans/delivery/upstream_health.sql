WITH upstreams AS (
    SELECT node_tag, upstream, count(*) AS fetches,
           count(*) FILTER (status BETWEEN 500 AND 599) AS failures,
           count(*) FILTER (status = 504) AS timeouts, sum(body_bytes_sent) AS body_bytes,
           avg(upstream_connect_time) FILTER (upstream_connect_time BETWEEN 0.001 AND 86400)
               AS mean_connect_seconds,
           list(upstream_response_time ORDER BY upstream_response_time)
               FILTER (upstream_response_time BETWEEN 0.001 AND 86400) AS sorted
    FROM requests WHERE upstream NOT IN ('-', '') GROUP BY ALL
)
SELECT * EXCLUDE (sorted), sorted[ceil(95 * len(sorted) / 100)::INT] AS p95_response_seconds
FROM upstreams
