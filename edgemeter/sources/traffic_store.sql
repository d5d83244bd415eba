-- The stored traffic's terms in DuckDB's SQL: dated.
dated AS (
    SELECT *, epoch(try_cast(record_time AS TIMESTAMP))::BIGINT AS bucket,
           left(record_time, 10) AS record_date, left(record_time, 7) AS billing_month
    FROM traffic_store
    WHERE regexp_full_match(record_time, '\d{4}-\d\d-\d\d \d\d:\d[05]:00')
      AND try_cast(record_time AS TIMESTAMP)::VARCHAR = record_time
)
