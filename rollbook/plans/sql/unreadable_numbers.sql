SELECT table_name, column_name, spelling, count(*) AS row_count
FROM read_cells
JOIN (SELECT DISTINCT column_name, cleaned_type FROM cleaned_cells) USING (column_name)
WHERE squished <> ''
  AND CASE WHEN cleaned_type = 'bigint' THEN as_integer IS NULL
           WHEN cleaned_type = 'double' THEN as_number IS NULL
           WHEN column_name = 'cpf_ficticio' THEN NOT regexp_full_match(spelling, '\D*(\d\D*){1,11}') END
GROUP BY ALL
