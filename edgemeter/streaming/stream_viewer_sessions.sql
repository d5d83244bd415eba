WITH flagged AS (
    SELECT *, floor(msec)::BIGINT AS logged,
           coalesce(floor(msec) - lag(floor(msec)) OVER viewing > 1800, true) AS opens
    FROM metered WHERE msec > 0 AND client IS NOT NULL
    WINDOW viewing AS (PARTITION BY sp_channel, remote_addr, http_user_agent ORDER BY msec)
), numbered AS (
    SELECT *, sum(opens::INT) OVER viewing AS session_no FROM flagged
    WINDOW viewing AS (PARTITION BY sp_channel, remote_addr, http_user_agent ORDER BY msec)
)
SELECT sp_channel, remote_addr, http_user_agent,
       make_timestamp(min(logged) * 1000000)::VARCHAR AS started_at,
       make_timestamp(max(logged) * 1000000)::VARCHAR AS ended_at,
       count(*) AS records, count(*) FILTER (segment_type = 2) AS requests, sum(traffic) AS traffic
FROM numbered
GROUP BY sp_channel, remote_addr, http_user_agent, session_no
