SELECT table_name, column_name,
       CASE WHEN shape = '' THEN 'empty'
            WHEN shape IN ('9999-99-99', '9999/99/99', '99/99/9999', '99-99-9999') THEN shape
            WHEN contains(shape, '99:99') THEN 'with_time'
            ELSE 'other' END AS layout,
       count(*) AS row_count
FROM (SELECT *, regexp_replace(squished, '\d', '9', 'g') AS shape
      FROM read_cells WHERE starts_with(column_name, 'data_') OR column_name = 'inicio_simulado')
GROUP BY ALL
