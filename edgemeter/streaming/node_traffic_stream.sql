SELECT sp_channel, node_tag, record_time, sum(traffic) AS traffic
FROM metered JOIN positions USING (topic, partition_num)
WHERE topic = 'edge_access' AND msg_offset >= position
GROUP BY ALL
