WITH ranges AS (
    SELECT host, path,
           try_cast(regexp_extract(http_range, '^bytes=(\d{1,18})-(\d{1,18})$', 1) AS BIGINT) AS a,
           try_cast(regexp_extract(http_range, '^bytes=(\d{1,18})-(\d{1,18})$', 2) AS BIGINT) AS b
    FROM requests WHERE status = 206 AND a <= b
), flagged AS (
    SELECT *, coalesce(a > 1 + max(b) OVER (PARTITION BY host, path ORDER BY a, b
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
              AS opens
    FROM ranges
), stretches AS (
    SELECT host, path, stretch, count(*) AS ranges, sum(b - a + 1) AS requested,
           max(b) - min(a) + 1 AS size
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY host, path ORDER BY a) AS stretch FROM flagged)
    GROUP BY ALL
)
SELECT host, path, sum(ranges)::BIGINT AS range_requests,
       sum(requested)::DECIMAL(38, 0) AS requested_bytes, sum(size)::BIGINT AS distinct_bytes,
       count(*) AS stretches, max(size) AS longest_stretch
FROM stretches
GROUP BY ALL
