SELECT table_name, raw_rows, row_count, column_count, null_cells,
       coalesce(failing, 0) AS invalid_rows, failing IS NULL AS passed
FROM (SELECT table_name, count(DISTINCT linha) AS raw_rows FROM raw_cells GROUP BY ALL)
JOIN (SELECT table_name, count(DISTINCT linha) AS row_count,
             count(DISTINCT column_name)::INTEGER AS column_count,
             count(*) FILTER (is_null) AS null_cells
      FROM cleaned_cells GROUP BY ALL) USING (table_name)
LEFT JOIN (SELECT table_name, count(DISTINCT linha) AS failing FROM failing_cells GROUP BY ALL)
    USING (table_name)
