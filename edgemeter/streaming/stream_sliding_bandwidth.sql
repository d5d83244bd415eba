SELECT sp_channel, make_timestamp(opens * 1000000)::VARCHAR AS window_start, count(*) AS records,
       sum(traffic) AS traffic, sum(traffic)::DOUBLE * 8 / 900 AS bandwidth_bps
FROM (SELECT *, bucket - unnest([0, 300, 600]) AS opens FROM metered)
GROUP BY ALL
