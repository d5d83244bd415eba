SELECT date_trunc('minute', make_timestamp(arrived_us))::VARCHAR AS batch_minute,
       uuid, sp, sum(bandwidth) AS bandwidth, location
FROM feed_events
WHERE topic = 'device_bandwidth'
GROUP BY ALL
