WITH points AS (
    SELECT node_tag, cache_hit, body_bytes_sent, ln(body_bytes_sent::DOUBLE) AS x, ln(request_time) AS y
    FROM requests
    WHERE status IN (200, 206) AND body_bytes_sent > 0 AND request_time BETWEEN 0.001 AND 86400
), fits AS (
    SELECT node_tag, cache_hit, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT body_bytes_sent) > 1
)
SELECT node_tag, cache_hit, count(*) AS requests, intercept, slope,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse,
       exp(intercept + slope * ln(1e6)) AS megabyte_seconds
FROM points JOIN fits USING (node_tag, cache_hit)
GROUP BY node_tag, cache_hit, intercept, slope
