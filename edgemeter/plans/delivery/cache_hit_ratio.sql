SELECT *, hit_requests / nullif(requests, 0) AS request_hit_ratio,
       hit_traffic::DOUBLE / nullif(traffic, 0) AS byte_hit_ratio
FROM (SELECT sp_channel, node_tag, record_date, count(*) FILTER (segment_type = 2) AS requests,
             count(*) FILTER (segment_type = 2 AND cache_hit) AS hit_requests,
             sum(traffic) AS traffic, coalesce(sum(traffic) FILTER (cache_hit), 0) AS hit_traffic
      FROM metered GROUP BY ALL)
