SELECT table_name, column_name,
       CASE WHEN squished = '' THEN 'blank'
            WHEN as_date IS NULL THEN 'unreadable'
            WHEN regexp_matches(first_word, '^\d{4}') THEN 'year_first'
            WHEN fields[2] > 12 THEN 'month_first'
            WHEN fields[1] <= 12 AND fields[1] <> fields[2] THEN 'ambiguous'
            ELSE 'day_first' END AS outcome,
       count(*) AS row_count, min(as_date) AS earliest, max(as_date) AS latest
FROM read_cells
WHERE starts_with(column_name, 'data_') OR column_name = 'inicio_simulado'
GROUP BY ALL
