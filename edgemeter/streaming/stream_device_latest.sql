WITH latest AS (
    SELECT uuid, sp, location, bandwidth, floor(arrived_us / 1000)::BIGINT AS last_seen_ms,
           count(*) OVER (PARTITION BY uuid) AS events
    FROM feed_events WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid
        ORDER BY arrived_us DESC, topic DESC, partition_num DESC, msg_offset DESC) = 1
)
SELECT *, max(last_seen_ms) OVER () - last_seen_ms > 3600000 AS silent FROM latest
