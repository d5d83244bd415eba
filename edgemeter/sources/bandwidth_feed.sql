-- The bandwidth feed's terms in DuckDB's SQL: reports and feed_events.
reports AS (
    SELECT topic, partition_num, msg_offset, epoch_us(arrived_at) AS arrived_us,
           floor(arrived_us / 1e6)::BIGINT AS arrived_second,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload END AS body,
           body ->> 'uuid' AS uuid, body ->> 'sp' AS sp, body ->> 'location' AS location,
           CASE WHEN regexp_full_match(body ->> 'bandwidth', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN try_cast(body ->> 'bandwidth' AS DOUBLE) END AS bandwidth,
           CASE WHEN body IS NULL THEN 'not_object'
                WHEN isfinite(bandwidth) THEN 'ok'
                ELSE 'bad_bandwidth' END AS verdict
    FROM bandwidth_feed
),
feed_events AS (SELECT * FROM reports WHERE verdict = 'ok')
