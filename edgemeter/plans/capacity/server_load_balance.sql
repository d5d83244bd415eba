SELECT node_tag, record_date, count(*) AS devices, sum(total) AS traffic,
       first(device_id ORDER BY total DESC, device_id) AS busiest_device,
       max(total) AS busiest_traffic,
       CASE WHEN sum(total) > 0 THEN max(total)::DOUBLE / avg(total) END AS imbalance
FROM (SELECT node_tag, record_date, device_id, sum(traffic) AS total
      FROM metered WHERE device_id NOT IN ('-', '') GROUP BY ALL)
GROUP BY ALL
