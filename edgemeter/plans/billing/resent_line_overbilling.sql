SELECT sp_channel, record_date, count(*) AS metered_lines, count(DISTINCT payload) AS distinct_lines,
       sum(traffic) AS billed_traffic,
       coalesce(sum(traffic) FILTER (copy_no > 1), 0) AS overbilled_traffic,
       max(copy_no) AS most_copies
FROM (SELECT *, row_number() OVER (PARTITION BY payload) AS copy_no FROM metered)
GROUP BY ALL
