WITH RECURSIVE servers AS (
    SELECT server_addr AS dependent, coalesce(sum(traffic) FILTER (is_metered), 0) AS traffic
    FROM records WHERE server_addr NOT IN ('-', '') GROUP BY ALL
), links AS (
    SELECT DISTINCT server_addr AS dependent, upstream FROM records
    WHERE server_addr NOT IN ('-', '') AND upstream <> server_addr
      AND upstream IN (SELECT dependent FROM servers)
), chains AS (
    SELECT dependent, upstream, 1 AS hops FROM links
    UNION
    SELECT c.dependent, l.upstream, hops + 1
    FROM chains c JOIN links l ON l.dependent = c.upstream
    WHERE l.upstream <> c.dependent AND hops < (SELECT count(*) FROM servers)
)
SELECT upstream AS server_addr, count(*) FILTER (hops = 1) AS direct_servers,
       count(*) AS dependent_servers, max(hops) AS max_hops, sum(traffic) AS exposed_traffic
FROM (SELECT dependent, upstream, min(hops) AS hops FROM chains GROUP BY ALL)
JOIN servers USING (dependent)
GROUP BY ALL
