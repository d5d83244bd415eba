WITH grid AS (
    SELECT sp_channel, billing_month,
           epoch(record_date::DATE)::BIGINT + unnest(range(0, 86400, 300)) AS bucket
    FROM (SELECT DISTINCT sp_channel, billing_month, record_date FROM dated)
), totals AS (
    SELECT sp_channel, billing_month, bucket, coalesce(sum(traffic), 0) AS total
    FROM grid LEFT JOIN dated USING (sp_channel, billing_month, bucket) GROUP BY ALL
)
SELECT sp_channel, billing_month, (count(*) // 288)::INT AS active_days,
       list(total ORDER BY total DESC)[count(*) // 20 + 1] AS p95_traffic,
       p95_traffic::DOUBLE * 8 / 300 AS p95_bps, sum(total) AS traffic
FROM totals
GROUP BY sp_channel, billing_month
