WITH gaps AS (
    SELECT sp_channel, floor(msec) - lag(floor(msec))
               OVER (PARTITION BY sp_channel, node_tag, host, path ORDER BY msec) AS gap
    FROM (SELECT DISTINCT ON (payload) * FROM requests WHERE request_method = 'GET' AND msec > 0)
)
SELECT sp_channel, lifetime_seconds, count(*) AS requests,
       count(*) FILTER (gap <= lifetime_seconds) AS reused_requests,
       reused_requests / count(*) AS reuse_ratio
FROM (SELECT *, unnest([60, 600, 3600, 86400]) AS lifetime_seconds FROM gaps)
GROUP BY sp_channel, lifetime_seconds
