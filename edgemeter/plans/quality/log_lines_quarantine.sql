WITH faults AS (
    SELECT topic, partition_num, msg_offset,
           arg_min(field_name, field_index) AS bad_field, arg_min(text, field_index) AS bad_value
    FROM log_values WHERE NOT is_valid GROUP BY ALL
)
SELECT topic, partition_num, msg_offset,
       CASE WHEN payload IS NULL THEN 'null_payload'
            WHEN field_count < 39 THEN 'too_few_fields'
            WHEN field_count > 39 THEN 'too_many_fields'
            ELSE 'bad_number' END AS reason,
       field_count::INT AS field_count, bad_field, bad_value, payload
FROM log_lines LEFT JOIN faults USING (topic, partition_num, msg_offset)
WHERE field_count IS DISTINCT FROM 39 OR bad_field IS NOT NULL
