WITH RECURSIVE usual AS (
    SELECT server_addr, first(upstream ORDER BY fetches DESC, upstream) AS main_upstream
    FROM (SELECT server_addr, upstream, count(*) AS fetches FROM records
          WHERE server_addr NOT IN ('-', '') AND upstream NOT IN ('-', '') GROUP BY ALL)
    GROUP BY ALL
), walks AS (
    SELECT server_addr, main_upstream, main_upstream AS tip, [server_addr] AS passed FROM usual
    UNION ALL
    SELECT w.server_addr, w.main_upstream, u.main_upstream, list_append(passed, tip)
    FROM walks w JOIN usual u ON u.server_addr = tip
    WHERE NOT list_contains(passed, tip)
)
SELECT server_addr, main_upstream,
       CASE WHEN NOT list_contains(passed, tip) THEN tip END AS root_addr,
       CASE WHEN NOT list_contains(passed, tip) THEN len(passed)::INT END AS hops,
       CASE WHEN NOT list_contains(passed, tip) THEN 'rooted'
            WHEN tip = server_addr THEN 'on_loop'
            ELSE 'into_loop' END AS state
FROM walks
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY server_addr)
