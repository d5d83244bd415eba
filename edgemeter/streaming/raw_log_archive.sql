SELECT record_date, node_tag, count(*) AS records, count(DISTINCT sp_channel) AS channels,
       sum(segment_bytes_sent) AS segment_bytes, sum(body_bytes_sent) AS body_bytes,
       max(length(request_uri))::INT AS longest_uri
FROM records
GROUP BY ALL
