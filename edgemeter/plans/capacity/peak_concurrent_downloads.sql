WITH downloads AS (
    SELECT DISTINCT payload, node_tag, floor(msec * 1000 + 0.5)::BIGINT AS end_ms,
           end_ms - floor(request_time * 1000 + 0.5)::BIGINT AS start_ms
    FROM requests WHERE msec > 0 AND request_time BETWEEN 0.001 AND 86400
), starts AS (
    SELECT d.payload, d.node_tag, d.start_ms, count(*) AS running
    FROM downloads d
    JOIN downloads o ON o.node_tag = d.node_tag AND o.start_ms <= d.start_ms AND d.start_ms < o.end_ms
    GROUP BY ALL
)
SELECT node_tag, strftime(make_timestamp(start_ms * 1000), '%Y-%m-%d') AS start_date,
       count(*) AS downloads, max(running) AS peak_downloads,
       first(start_ms ORDER BY running DESC, start_ms) AS peak_at_ms
FROM starts
GROUP BY ALL
