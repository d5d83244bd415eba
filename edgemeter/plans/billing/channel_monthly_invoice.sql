WITH usable AS MATERIALIZED (
    SELECT * FROM channel_tariffs
    WHERE sp_channel IS NOT NULL AND valid_from IS NOT NULL AND unit_price >= 0
      AND coalesce(minimum_charge, 0) >= 0 AND billing_method IN ('p95', 'daily_peak', 'volume')
      AND time_zone IN (SELECT name FROM pg_timezone_names() WHERE name = 'UTC' OR name LIKE '%/%')
), bucket_totals AS (
    SELECT sp_channel, bucket, sum(traffic)::HUGEINT AS traffic FROM dated GROUP BY ALL
), assigned AS (
    SELECT *, (SELECT max(tariff_id) FROM usable u
               WHERE u.sp_channel = b.sp_channel AND to_timestamp(bucket) >= valid_from
                 AND to_timestamp(bucket) < coalesce(valid_until, 'infinity')) AS tariff_id
    FROM bucket_totals b
), local_days AS (
    SELECT a.sp_channel, tariff_id, coalesce(time_zone, 'UTC') AS place,
           timezone(place, to_timestamp(bucket))::DATE AS local_day, list(traffic) AS totals
    FROM assigned a LEFT JOIN usable USING (tariff_id) GROUP BY ALL
), used AS (
    SELECT sp_channel, left(local_day::VARCHAR, 7) AS billing_month, tariff_id,
           sum(list_sum(totals)) AS traffic, sum(list_max(totals)) AS peaks, count(*) AS day_count,
           list_sort(flatten(list(list_resize(totals, (
               epoch(timezone(place, (local_day + 1)::TIMESTAMP))
               - epoch(timezone(place, local_day::TIMESTAMP)))::BIGINT // 300, 0)))) AS curve
    FROM local_days GROUP BY ALL
), month_starts AS (
    SELECT sp_channel, billing_month, tariff_id,
           timezone(time_zone, (billing_month || '-01')::TIMESTAMP) AS began
    FROM usable, (SELECT DISTINCT billing_month FROM used)
), opened AS (
    SELECT sp_channel, billing_month, tariff_id, true AS opens FROM month_starts s
    WHERE tariff_id = (SELECT max(u.tariff_id) FROM usable u
                       WHERE u.sp_channel = s.sp_channel AND began >= valid_from
                         AND began < coalesce(valid_until, 'infinity'))
), fractions AS (
    SELECT *, coalesce(CASE billing_method WHEN 'volume' THEN traffic WHEN 'daily_peak' THEN peaks
                            ELSE curve[(95 * len(curve) + 99) // 100] END, 0) AS billed,
           CASE billing_method WHEN 'volume' THEN 1000000000 WHEN 'p95' THEN 37500000
                WHEN 'daily_peak' THEN 37500000 * coalesce(day_count, 1) END::HUGEINT AS per_unit
    FROM used FULL JOIN opened USING (sp_channel, billing_month, tariff_id)
    LEFT JOIN (SELECT * EXCLUDE (sp_channel) FROM usable) USING (tariff_id)
)
SELECT sp_channel, billing_month, tariff_id, coalesce(traffic, 0)::DECIMAL(38, 0) AS traffic,
       billed::DOUBLE / per_unit::DOUBLE AS quantity,
       CASE WHEN tariff_id IS NOT NULL THEN greatest(
           ((billed * (unit_price * 10000)::HUGEINT + 50 * per_unit) // (100 * per_unit))
               ::DECIMAL(35, 0) * 0.01,
           coalesce(if(opens, minimum_charge, NULL), 0)) END::DECIMAL(38, 2) AS amount
FROM fractions
