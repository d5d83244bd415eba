WITH referred AS (
    SELECT sp_channel, client, traffic, sum(traffic) OVER (PARTITION BY sp_channel) AS channel_traffic,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals,
           translate(host, capitals, lower(capitals)) AS own,
           regexp_extract(translate(http_referer, capitals, lower(capitals)),
                          '^https?://([^/:?#]*)', 1) AS site
    FROM metered
)
SELECT sp_channel, site, count(*) AS records, count(DISTINCT client) AS distinct_clients,
       sum(traffic) AS traffic, sum(traffic)::DOUBLE / nullif(max(channel_traffic), 0) AS channel_share
FROM referred
WHERE site <> '' AND site <> own AND NOT ends_with(site, '.' || own)
GROUP BY ALL
