-- The cleaned cells that break a range or a domain rule.
SELECT table_name, linha, column_name, 'range' AS rule_name, NULL::VARCHAR AS bad_text,
       coalesce(number_value, integer_value) AS bad_number
FROM cleaned_cells JOIN value_ranges USING (column_name)
WHERE bad_number < low OR bad_number > high
UNION ALL
SELECT table_name, linha, column_name, 'domain', text_value, NULL
FROM cleaned_cells JOIN label_columns USING (table_name, column_name)
WHERE kind = 'category' AND column_name <> 'origem_captacao'
  AND NOT list_contains(labels, text_value) AND text_value IS DISTINCT FROM default_label
