WITH days AS (
    SELECT sp_channel, billing_month, record_date, sum(total) AS traffic, max(total) AS peak,
           first(record_time ORDER BY total DESC, record_time) AS peak_time
    FROM (SELECT sp_channel, billing_month, record_date, record_time, sum(traffic) AS total
          FROM dated GROUP BY ALL)
    GROUP BY ALL
)
SELECT sp_channel, record_date, traffic, peak_time, peak::DOUBLE * 8 / 300 AS peak_bps,
       row_number() OVER (PARTITION BY sp_channel, billing_month ORDER BY peak DESC, record_date)::INT
           AS month_rank,
       avg(peak_bps) OVER (PARTITION BY sp_channel, billing_month) AS month_mean_peak_bps
FROM days
