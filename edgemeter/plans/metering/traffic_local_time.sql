SELECT sp_channel, node_tag,
       timezone('America/New_York', to_timestamp(bucket))::VARCHAR AS record_time,
       sum(traffic) AS traffic, count(DISTINCT bucket)::INT AS utc_buckets
FROM metered
GROUP BY 1, 2, 3
