WITH days AS (
    SELECT sp_channel, record_date, count(*) AS requests,
           count(*) FILTER (status BETWEEN 200 AND 299) AS status_2xx,
           count(*) FILTER (status BETWEEN 300 AND 399) AS status_3xx,
           count(*) FILTER (status BETWEEN 400 AND 499) AS status_4xx,
           count(*) FILTER (status BETWEEN 500 AND 599) AS status_5xx,
           count(*) FILTER (status NOT BETWEEN 200 AND 599) AS status_other,
           1 - status_5xx / count(*) AS availability,
           count(*) FILTER (response_time BETWEEN 0.001 AND 86400) AS timed_requests,
           list(response_time ORDER BY response_time) FILTER (response_time BETWEEN 0.001 AND 86400)
               AS sorted
    FROM requests GROUP BY sp_channel, record_date
)
SELECT * EXCLUDE (sorted), sorted[ceil(50 * timed_requests / 100)::INT] AS p50_seconds,
       sorted[ceil(95 * timed_requests / 100)::INT] AS p95_seconds,
       sorted[ceil(99 * timed_requests / 100)::INT] AS p99_seconds
FROM days
