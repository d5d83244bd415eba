SELECT sp_channel, node_tag, record_time, coalesce(held, 0) + coalesce(added, 0) AS traffic,
       held AS previous_traffic,
       CASE WHEN held IS NULL THEN 'inserted' WHEN added IS NULL THEN 'kept' ELSE 'updated' END
           AS outcome
FROM (SELECT sp_channel, node_tag, record_time, sum(traffic) AS held FROM traffic_store GROUP BY ALL)
FULL JOIN (SELECT sp_channel, node_tag, record_time, sum(traffic) AS added FROM metered GROUP BY ALL)
USING (sp_channel, node_tag, record_time)
