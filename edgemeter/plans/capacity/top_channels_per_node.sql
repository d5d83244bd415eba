WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY node_tag, record_date ORDER BY traffic DESC, sp_channel)::INT
               AS traffic_rank,
           traffic::DOUBLE / nullif(sum(traffic) OVER (PARTITION BY node_tag, record_date), 0)
               AS node_share
    FROM (SELECT node_tag, record_date, sp_channel, sum(traffic) AS traffic FROM dated GROUP BY ALL)
)
SELECT r.node_tag, r.record_date, r.traffic_rank, r.sp_channel, r.traffic, r.node_share,
       p.traffic_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.node_tag = r.node_tag AND p.sp_channel = r.sp_channel
                  AND p.record_date::DATE = r.record_date::DATE - 1
WHERE r.traffic_rank <= 5
