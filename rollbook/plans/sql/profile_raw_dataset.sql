SELECT table_name, column_name, raw_rows, blank_cells, cleaned_type,
       max(kept_rows) OVER (PARTITION BY table_name) AS cleaned_rows, null_cells
FROM (SELECT table_name, column_name, count(*) AS raw_rows,
             count(*) FILTER (coalesce(cell, '') = '') AS blank_cells
      FROM raw_cells GROUP BY ALL)
LEFT JOIN (SELECT table_name, column_name, cleaned_type, count(*) AS kept_rows,
                  count(*) FILTER (is_null) AS null_cells
           FROM cleaned_cells GROUP BY ALL) USING (table_name, column_name)
