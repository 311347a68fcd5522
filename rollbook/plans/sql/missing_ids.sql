SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_ids,
       count(*) FILTER (regexp_full_match(cell, '[\s\x0b\x1c-\x1f\x{85}\pZ]*')) AS blank_ids,
       null_ids = 0 AS passed
FROM raw_cells
WHERE ends_with(column_name, '_id')
GROUP BY table_name, column_name
