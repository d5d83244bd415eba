WITH caches AS (SELECT server_addr FROM metered WHERE server_addr NOT IN ('-', ''))
SELECT sp_channel, record_date,
       coalesce(sum(traffic) FILTER (remote_addr NOT IN (FROM caches)), 0) AS viewer_traffic,
       coalesce(sum(traffic) FILTER (remote_addr IN (FROM caches)), 0) AS internal_traffic,
       coalesce(sum(traffic) FILTER (NOT cache_hit AND upstream NOT IN ('-', '')
                                     AND upstream NOT IN (FROM caches)), 0) AS origin_traffic,
       1 - origin_traffic::DOUBLE / nullif(viewer_traffic, 0)::DOUBLE AS offload_ratio
FROM metered
GROUP BY sp_channel, record_date
