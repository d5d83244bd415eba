SELECT node_tag, http_x_session_id, count(*) FILTER (segment_type <> 0) AS pieces,
       coalesce(sum(segment_bytes_sent) FILTER (segment_type <> 0), 0) AS piece_bytes,
       max(bytes_sent) FILTER (segment_type IN (0, 2)) AS declared_bytes,
       count(DISTINCT bucket) FILTER (segment_type <> 0) AS buckets,
       CASE WHEN NOT bool_or(segment_type = 2) THEN 'open'
            WHEN piece_bytes = declared_bytes THEN 'complete'
            ELSE 'mismatch' END AS state
FROM (SELECT DISTINCT ON (payload) * FROM records WHERE http_x_session_id NOT IN ('-', ''))
GROUP BY node_tag, http_x_session_id
