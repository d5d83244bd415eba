WITH steps AS (
    SELECT host, path, lead(path) OVER viewing AS next_path,
           floor(lead(msec) OVER viewing) - floor(msec) AS pause
    FROM (SELECT DISTINCT ON (payload) * FROM requests
          WHERE request_method = 'GET' AND status IN (200, 206) AND msec > 0 AND client IS NOT NULL)
    WINDOW viewing AS (PARTITION BY remote_addr, http_user_agent, host ORDER BY msec, path)
)
SELECT host, path,
       row_number() OVER (PARTITION BY host, path ORDER BY transitions DESC, next_path)::INT
           AS choice_rank,
       next_path, transitions,
       transitions / sum(transitions) OVER (PARTITION BY host, path) AS probability
FROM (SELECT host, path, next_path, count(*) AS transitions
      FROM steps WHERE next_path <> path AND pause <= 60 GROUP BY ALL)
QUALIFY choice_rank <= 3 AND transitions >= 2
