WITH rules AS (
    SELECT table_name, column_name,
           unnest(['present', 'type',
                   CASE WHEN ends_with(column_name, '_id') THEN 'not_null' END,
                   CASE WHEN is_key THEN 'unique' END,
                   CASE WHEN low IS NOT NULL THEN 'range' END,
                   CASE WHEN kind = 'category' AND column_name <> 'origem_captacao' THEN 'domain' END])
               AS rule_name
    FROM (SELECT table_name, column_name, bool_and(text_value IS NOT DISTINCT FROM record_id) AS is_key
          FROM cleaned_cells GROUP BY ALL)
    LEFT JOIN value_ranges USING (column_name)
    LEFT JOIN label_columns USING (table_name, column_name)
)
SELECT table_name, column_name, rule_name, count(row_count) AS failing_values,
       coalesce(sum(row_count), 0)::BIGINT AS failing_rows, failing_values = 0 AS passed
FROM rules LEFT JOIN validate_dataset USING (table_name, column_name, rule_name)
WHERE rule_name IS NOT NULL
GROUP BY table_name, column_name, rule_name
