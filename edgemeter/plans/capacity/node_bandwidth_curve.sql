WITH grid AS (
    SELECT node_tag, record_date,
           epoch(record_date::DATE)::BIGINT + unnest(range(0, 86400, 300)) AS bucket
    FROM (SELECT DISTINCT node_tag, record_date FROM dated)
), curve AS (
    SELECT node_tag, grid.record_date, bucket, coalesce(sum(traffic), 0) AS traffic,
           count(traffic) > 0 AS reported
    FROM grid LEFT JOIN dated USING (node_tag, bucket) GROUP BY ALL
)
SELECT c.node_tag, make_timestamp(c.bucket * 1000000)::VARCHAR AS record_time, c.traffic, c.reported,
       c.traffic::DOUBLE * 8 / 300 AS bandwidth_bps,
       sum(c.traffic) OVER (PARTITION BY c.node_tag, c.record_date ORDER BY c.bucket)
           AS day_traffic_so_far,
       p.traffic::DOUBLE * 8 / 300 AS previous_day_bps
FROM curve c LEFT JOIN curve p ON p.node_tag = c.node_tag AND p.bucket = c.bucket - 86400
