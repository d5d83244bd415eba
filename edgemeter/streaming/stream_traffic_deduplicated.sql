SELECT sp_channel, node_tag, record_time, count(*) AS lines, sum(traffic) AS traffic
FROM (SELECT DISTINCT ON (payload) * FROM metered)
GROUP BY ALL
