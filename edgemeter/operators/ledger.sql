-- The ledger's terms in DuckDB's SQL: positions.
positions AS (
    SELECT topic, partition_num, max(from_offset) AS position
    FROM offset_ledger
    WHERE topic IS NOT NULL AND partition_num IS NOT NULL AND from_offset IS NOT NULL
    GROUP BY ALL
)
