WITH timed AS (
    SELECT node_tag, traffic, floor(msec * 1000 + 0.5)::BIGINT AS last_ms,
           CASE WHEN duration BETWEEN 0.001 AND 86400 THEN floor(duration * 1000 + 0.5)::BIGINT
                ELSE 1 END AS length_ms,
           last_ms - length_ms + 1 AS first_ms
    FROM metered WHERE msec > 0
)
SELECT node_tag, make_timestamp(start_ms * 1000)::VARCHAR AS record_time, count(*) AS pieces,
       sum(traffic::DOUBLE * (least(last_ms, start_ms + 299999) - greatest(first_ms, start_ms) + 1)
           / length_ms) AS prorated_traffic,
       prorated_traffic * 8 / 300 AS bandwidth_bps
FROM (SELECT *, unnest(range(floor(first_ms / 300000)::BIGINT * 300000, last_ms + 1, 300000))
                AS start_ms
      FROM timed)
GROUP BY node_tag, start_ms
