WITH totals AS (
    SELECT sp_channel, record_time, bucket, sum(on_node) AS traffic,
           first(node_tag ORDER BY on_node DESC, node_tag) AS top_node
    FROM (SELECT sp_channel, record_time, bucket, node_tag, sum(traffic) AS on_node
          FROM dated GROUP BY ALL)
    GROUP BY ALL
)
SELECT t.sp_channel, t.record_time, t.traffic, count(*)::INT AS history_buckets,
       list(h.traffic ORDER BY h.traffic)[ceil(count(*) / 2)::INT] AS baseline_traffic,
       t.traffic::DOUBLE / baseline_traffic AS spike_ratio, t.top_node
FROM totals t
JOIN totals h ON h.sp_channel = t.sp_channel AND h.bucket >= t.bucket - 3600 AND h.bucket < t.bucket
GROUP BY t.sp_channel, t.record_time, t.traffic, t.top_node
HAVING history_buckets >= 6 AND baseline_traffic > 0 AND t.traffic > 3 * baseline_traffic
