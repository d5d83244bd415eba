WITH logged AS (
    SELECT device_id, left(record_time, 13) || ':00:00' AS hour_start, count(*) AS records,
           sum(traffic) AS traffic
    FROM metered WHERE device_id NOT IN ('-', '') GROUP BY ALL
), reported AS (
    SELECT uuid AS device_id, date_trunc('hour', make_timestamp(arrived_us))::VARCHAR AS hour_start,
           count(*) AS events, avg(bandwidth) AS mean_bandwidth
    FROM feed_events WHERE uuid NOT IN ('-', '') GROUP BY ALL
)
SELECT device_id, hour_start, coalesce(l.records, 0) AS records, coalesce(l.traffic, 0) AS traffic,
       coalesce(r.events, 0) AS events, mean_bandwidth,
       CASE WHEN r.events IS NULL THEN 'log_only' WHEN l.records IS NULL THEN 'feed_only'
            ELSE 'both' END AS seen_in
FROM logged l FULL JOIN reported r USING (device_id, hour_start)
