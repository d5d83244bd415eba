SELECT sp_channel, row_number() OVER heaviest::INT AS traffic_rank, host, path, traffic, requests,
       distinct_clients,
       (sum(traffic) OVER heaviest)::DOUBLE / nullif(sum(traffic) OVER (PARTITION BY sp_channel), 0)
           AS cumulative_share
FROM (SELECT sp_channel, host, path, sum(traffic) AS traffic,
             count(*) FILTER (segment_type = 2) AS requests, count(DISTINCT client) AS distinct_clients
      FROM metered GROUP BY ALL)
WINDOW heaviest AS (PARTITION BY sp_channel ORDER BY traffic DESC, host, path)
QUALIFY traffic_rank <= 10
