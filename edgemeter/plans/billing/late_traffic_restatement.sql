SELECT sp_channel, record_date,
       coalesce(sum(traffic) FILTER (NOT late), 0) AS traffic_at_close,
       sum(traffic) FILTER (late) AS late_traffic, count(*) FILTER (late) AS late_rows,
       sum(traffic) AS final_traffic, max(batch_ms) AS settled_ms
FROM (SELECT *, ((submit_id - 1) >> 17) + 1288834974657 AS batch_ms,
             batch_ms > epoch_ms(record_date::TIMESTAMP + INTERVAL 25 HOUR) AS late
      FROM dated)
GROUP BY ALL
HAVING bool_or(late)
