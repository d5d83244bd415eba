-- The access log's terms in DuckDB's SQL: log_lines, log_values, records, metered and requests.
log_format AS (
    SELECT generate_subscripts(names, 1) - 1 AS field_index, unnest(names) AS field_name
    FROM (SELECT [
        'http_x_session_id', 'sp_channel', 'msec', 'request_method', 'request_uri', 'status',
        'response_time', 'response_header_length', 'segment_bytes_sent', 'is_hit', 'remote_port',
        'remote_addr', 'device_id', 'device_node', 'http_referer', 'upstream_response_time',
        'request_length', 'http_user_agent', 'host', 'upstream_connect_time', 'scheme', 'duration',
        'remote_user', 'server_addr', 'server_port', 'msec_first', 'bytes_sent', 'segment_type',
        'upstream_addr', 'status_auth', 'http_range', 'server_protocol', 'body_bytes_sent',
        'request_time', 'ant_auth_info', 'content_type', 'cache_control', 'ant_log_append',
        'unknown'] AS names)
),
log_lines AS (
    SELECT *, string_split(rtrim(payload, '|'), '|') AS f,
           CASE WHEN rtrim(payload, '|') = '' THEN 0 ELSE len(f) END AS field_count,
           epoch_us(arrived_at) AS arrived_us,
           floor(arrived_us / 1e6)::BIGINT AS arrived_second,
           strftime(make_timestamp(arrived_us), '%Y-%m-%d') AS arrival_date
    FROM access_log
),
log_values AS (
    SELECT topic, partition_num, msg_offset, arrival_date, field_index, field_name, text,
           CASE WHEN text = '-' THEN 0
                ELSE try_cast(regexp_extract(text,
                    '^[\x00-\x20]*([+-]?(?:NaN|Infinity))[\x00-\x20]*$', 1) || regexp_extract(text,
                    '^[\x00-\x20]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[dDfF]?[\x00-\x20]*$',
                    1) AS DOUBLE) END AS number,
           CASE WHEN text = '-' THEN true
                WHEN field_index = 2 THEN coalesce(abs(number) < 1e10, false)
                WHEN field_index IN (6, 15, 19, 21, 25, 33) THEN number IS NOT NULL
                WHEN field_index IN (5, 7, 10, 16, 27)
                    THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL
                WHEN field_index IN (8, 26, 32)
                    THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
                ELSE true END AS is_valid
    FROM (SELECT topic, partition_num, msg_offset, arrival_date,
                 generate_subscripts(f, 1) - 1 AS field_index, unnest(f) AS text
          FROM log_lines WHERE field_count = 39)
    JOIN log_format USING (field_index)
),
records AS (
    SELECT topic, partition_num, msg_offset, payload, arrived_us, arrived_second, arrival_date,
           f[1] AS http_x_session_id, f[2] AS sp_channel, n[3] AS msec, f[4] AS request_method,
           f[5] AS request_uri, try_cast(n[6] AS INT) AS status, n[7] AS response_time,
           try_cast(n[8] AS INT) AS response_header_length,
           coalesce(try_cast(f[9] AS BIGINT), 0)::DECIMAL(38, 0) AS segment_bytes_sent,
           f[10] AS is_hit, try_cast(n[11] AS INT) AS remote_port, f[12] AS remote_addr,
           f[13] AS device_id, f[14] AS device_node, f[15] AS http_referer,
           n[16] AS upstream_response_time,
           try_cast(n[17] AS INT) AS request_length, f[18] AS http_user_agent, f[19] AS host,
           n[20] AS upstream_connect_time, f[21] AS scheme, n[22] AS duration,
           f[23] AS remote_user, f[24] AS server_addr, f[25] AS server_port, n[26] AS msec_first,
           coalesce(try_cast(f[27] AS BIGINT), 0)::DECIMAL(38, 0) AS bytes_sent,
           try_cast(n[28] AS INT) AS segment_type, f[29] AS upstream_addr, f[30] AS status_auth,
           f[31] AS http_range, f[32] AS server_protocol,
           coalesce(try_cast(f[33] AS BIGINT), 0)::DECIMAL(38, 0) AS body_bytes_sent,
           n[34] AS request_time, f[35] AS ant_auth_info, f[36] AS content_type,
           f[37] AS cache_control, f[38] AS ant_log_append, f[39] AS "unknown",
           device_node AS node_tag,
           request_method NOT IN ('HEAD', 'PURGE') AND segment_type <> 0 AS is_metered,
           segment_bytes_sent + CASE WHEN segment_type = 2 THEN request_length ELSE 0 END AS traffic,
           if(abs(msec) < 1e10, trunc(msec), 0)::BIGINT // 300 * 300 AS bucket,
           make_timestamp(bucket * 1000000)::VARCHAR AS record_time,
           left(record_time, 10) AS record_date,
           nullif(nullif(remote_addr, '-'), '') AS client,
           split_part(request_uri, '?', 1) AS path,
           regexp_replace(upstream_addr, ':\d+$', '') AS upstream,
           translate(is_hit, 'hit', 'HIT') = 'HIT' AS cache_hit
    FROM log_lines
    JOIN (SELECT topic, partition_num, msg_offset, list(number ORDER BY field_index) AS n
          FROM log_values GROUP BY ALL HAVING bool_and(is_valid))
    USING (topic, partition_num, msg_offset)
),
metered AS (SELECT * FROM records WHERE is_metered),
requests AS (SELECT * FROM metered WHERE segment_type = 2)
