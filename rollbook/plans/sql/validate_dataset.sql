SELECT table_name, column_name, rule_name, bad_text, bad_number, count(*) AS row_count
FROM failing_cells
GROUP BY ALL
