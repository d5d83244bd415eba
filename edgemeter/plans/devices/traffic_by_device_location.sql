WITH states AS (
    SELECT uuid, arrived_us, sp, location FROM feed_events WHERE uuid NOT IN ('-', '')
    QUALIFY row_number() OVER (PARTITION BY uuid, arrived_us
                               ORDER BY topic DESC, partition_num DESC, msg_offset DESC) = 1
)
SELECT record_date, uuid IS NOT NULL AS located, sp, location, count(*) AS records,
       sum(traffic) AS traffic
FROM metered m ASOF LEFT JOIN states s ON s.uuid = m.device_id AND s.arrived_us <= m.arrived_us
GROUP BY ALL
