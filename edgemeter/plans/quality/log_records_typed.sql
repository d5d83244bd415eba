SELECT * EXCLUDE (payload, arrived_us, arrived_second, arrival_date, node_tag, is_metered, traffic,
                  bucket, record_time, record_date, client, path, upstream, cache_hit)
FROM records
