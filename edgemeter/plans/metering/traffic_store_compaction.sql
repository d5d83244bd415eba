SELECT sp_channel, node_tag, record_time, max(submit_id) AS submit_id, sum(traffic) AS traffic,
       count(*) AS merged_rows
FROM traffic_store
GROUP BY ALL
