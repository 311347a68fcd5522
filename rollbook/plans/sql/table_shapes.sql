SELECT table_name, 'raw' AS layer, count(DISTINCT linha) AS row_count,
       count(DISTINCT column_name)::INTEGER AS column_count
FROM raw_cells GROUP BY table_name
UNION ALL
SELECT table_name, 'cleaned', count(DISTINCT linha), count(DISTINCT column_name)::INTEGER
FROM cleaned_cells GROUP BY table_name
