WITH running AS (
    SELECT sp_channel, left(record_time, 7) AS billing_month, record_time,
           sum(sum(traffic)) OVER (PARTITION BY sp_channel, billing_month ORDER BY record_time) AS so_far
    FROM metered GROUP BY sp_channel, record_time
)
SELECT sp_channel, billing_month, tier_bytes, min(record_time) AS crossed_at,
       first(so_far ORDER BY record_time) AS traffic_so_far
FROM (SELECT *, unnest([1e8, 1e9, 1e10, 1e11, 1e12])::BIGINT AS tier_bytes FROM running)
WHERE so_far >= tier_bytes
GROUP BY ALL
