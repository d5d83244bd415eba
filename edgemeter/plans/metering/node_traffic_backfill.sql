SELECT sp_channel, node_tag, record_date, record_time, sum(traffic) AS traffic
FROM metered
GROUP BY ALL
