WITH cacheable AS (
    SELECT * FROM requests WHERE request_method = 'GET' AND status IN (200, 206) AND msec > 0
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY topic, partition_num, msg_offset) = 1
), numbered AS (
    SELECT node_tag, [host, path, http_range] AS item, body_bytes_sent, row_number() OVER (
        PARTITION BY node_tag ORDER BY msec, topic, partition_num, msg_offset) AS place
    FROM cacheable
), linked AS MATERIALIZED (
    SELECT node_tag, place, lag(place) OVER in_order AS previous, lead(place) OVER in_order AS next,
           greatest(max(body_bytes_sent) OVER (PARTITION BY node_tag, item), 0) AS size
    FROM numbered WINDOW in_order AS (PARTITION BY node_tag, item ORDER BY place)
), distances AS (
    SELECT r.node_tag, r.place, r.size, sum(since.size) AS distance
    FROM linked r LEFT JOIN linked since
      ON since.node_tag = r.node_tag AND since.place > r.previous AND since.place <= r.place
     AND coalesce(since.next, 9223372036854775807) > r.place
    GROUP BY ALL
)
SELECT node_tag, capacity_bytes, count(*) AS requests, sum(size) AS requested_bytes,
       count(*) FILTER (distance <= capacity_bytes) AS served_requests,
       sum(if(distance <= capacity_bytes, size, 0))::DECIMAL(38, 0) AS served_bytes
FROM distances, (SELECT (10 ** unnest(range(7, 12)))::BIGINT AS capacity_bytes)
GROUP BY ALL
