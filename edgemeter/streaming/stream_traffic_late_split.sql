SELECT node_tag, record_time, coalesce(sum(traffic) FILTER (NOT late), 0) AS on_time_traffic,
       coalesce(sum(traffic) FILTER (late), 0) AS late_traffic, count(*) FILTER (late) AS late_records
FROM (SELECT *, arrived_us > (bucket + 900) * 1000000 AS late FROM metered)
GROUP BY ALL
