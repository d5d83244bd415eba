SELECT ((floor(arrived_second / 10)::BIGINT + 1) * 10000 - 1288834974657) * 131072 + 1 AS submit_id,
       sp_channel, node_tag, record_time, sum(traffic) AS traffic
FROM metered
GROUP BY ALL
