WITH peaks AS (
    SELECT node_tag, billing_month, bucket,
           ceil(count(*) OVER (PARTITION BY node_tag, billing_month) / 20)::INT AS peak_buckets
    FROM dated GROUP BY node_tag, billing_month, bucket
    QUALIFY row_number() OVER (PARTITION BY node_tag, billing_month ORDER BY sum(traffic) DESC, bucket)
            <= peak_buckets
)
SELECT node_tag, billing_month, sp_channel, peak_buckets, sum(traffic) AS peak_traffic,
       peak_traffic::DOUBLE
           / nullif(sum(peak_traffic) OVER (PARTITION BY node_tag, billing_month), 0) AS cost_share
FROM dated JOIN peaks USING (node_tag, billing_month, bucket)
GROUP BY node_tag, billing_month, sp_channel, peak_buckets
