WITH buckets AS (
    SELECT record_time, sp_channel, node_tag, sum(traffic) AS traffic
    FROM dated GROUP BY record_time, CUBE (sp_channel, node_tag)
)
SELECT grain, left(record_time, width) AS period, sp_channel, node_tag, sum(traffic) AS traffic,
       count(*) AS active_buckets, max(traffic)::DOUBLE * 8 / 300 AS peak_bps
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain, unnest([13, 10, 7]) AS width FROM buckets)
GROUP BY ALL
