WITH tried AS (
    SELECT *, (SELECT count(*) FROM offset_ledger l
               WHERE l.topic = r.topic AND l.partition_num = r.partition_num
                 AND l.from_offset = r.from_offset) AS matched_rows
    FROM batch_ranges r LEFT JOIN positions USING (topic, partition_num)
    QUALIFY attempt_id = min(attempt_id) OVER (PARTITION BY topic)
)
SELECT topic, partition_num, attempt_id, matched_rows,
       CASE WHEN matched_rows = 1 THEN 'ok'
            WHEN matched_rows > 1 THEN 'ambiguous'
            WHEN position IS NULL THEN 'missing'
            WHEN from_offset < position THEN 'replay'
            ELSE 'gap' END AS verdict,
       bool_and(matched_rows = 1) OVER (PARTITION BY topic) AS committed,
       CASE WHEN committed
            THEN greatest(until_offset, (
                SELECT max(l.from_offset) FROM offset_ledger l
                WHERE l.topic = t.topic AND l.partition_num = t.partition_num
                  AND l.from_offset <> t.from_offset))
            ELSE position END AS position_after
FROM tried t
