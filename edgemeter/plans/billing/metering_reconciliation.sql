SELECT l.arrival_date, sp_channel,
       CASE WHEN sp_channel IS NULL THEN 'malformed'
            WHEN request_method = 'HEAD' THEN 'head'
            WHEN request_method = 'PURGE' THEN 'purge'
            WHEN segment_type = 0 THEN 'summary'
            ELSE 'metered' END AS outcome,
       count(*) AS messages, coalesce(sum(segment_bytes_sent), 0) AS segment_bytes,
       coalesce(sum(request_length) FILTER (segment_type = 2), 0)::DECIMAL(38, 0) AS request_bytes
FROM log_lines l LEFT JOIN records USING (topic, partition_num, msg_offset)
GROUP BY ALL
