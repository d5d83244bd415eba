SELECT topic, strftime(make_timestamp(arrived_us), '%Y-%m-%d') AS arrival_date, uuid, sp, location,
       sum(bandwidth) AS bandwidth, count(*) AS events, max(bandwidth) AS peak_bandwidth
FROM feed_events
GROUP BY ALL
