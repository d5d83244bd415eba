SELECT submit_id, ((submit_id - 1) >> 17) + 1288834974657 AS batch_ms,
       ((submit_id - 1) & 131071)::INT AS sequence_no,
       count(*) AS stored_rows, sum(traffic) AS traffic,
       count(*) - count(DISTINCT (sp_channel, node_tag, record_time)) AS repeated_keys,
       batch_ms - lag(batch_ms) OVER (ORDER BY submit_id) AS gap_ms
FROM traffic_store
GROUP BY submit_id
