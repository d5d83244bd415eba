SELECT arrival_date, field_index::INT AS field_index, field_name, count(*) AS lines,
       count(*) FILTER (text = '-') AS dashes, count(*) FILTER (text = '') AS empties,
       count(*) FILTER (NOT is_valid) AS invalid_numbers, count(DISTINCT text) AS distinct_values,
       max(length(text))::INT AS max_length
FROM log_values
GROUP BY ALL
