WITH RECURSIVE uses AS (
    SELECT DISTINCT client, ant_auth_info AS token FROM records
    WHERE client IS NOT NULL AND ant_auth_info NOT IN ('-', '')
), reached AS (
    SELECT client, client AS other FROM uses
    UNION
    SELECT r.client, b.client
    FROM reached r JOIN uses a ON a.client = r.other JOIN uses b ON b.token = a.token
)
SELECT r.client AS remote_addr, min(other) AS ring_id, count(DISTINCT other) AS ring_clients,
       count(DISTINCT token) AS ring_tokens, count(*) FILTER (other = r.client) AS client_tokens
FROM reached r JOIN uses u ON u.client = other
GROUP BY r.client
HAVING ring_clients > 1
