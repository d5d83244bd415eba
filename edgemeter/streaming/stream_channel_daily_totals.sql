SELECT sp_channel, record_date, sum(traffic) AS traffic, count(*) AS records,
       count(*) FILTER (segment_type = 2) AS requests,
       min(record_time) AS first_bucket, max(record_time) AS last_bucket
FROM metered
GROUP BY ALL
