SELECT table_name, column_name, spelling, match_key,
       CASE WHEN match_key = '' THEN default_label
            WHEN kind = 'acronym' THEN upper(match_key)
            WHEN vocabulary = 'subject' AND match_key = 'mat' THEN 'Matemática'
            WHEN list_contains(match_keys, match_key) THEN labels[list_position(match_keys, match_key)]
            WHEN kind = 'place' THEN as_name
            ELSE squished END AS label,
       row_count
FROM (SELECT table_name, column_name, coalesce(cell, '') AS spelling, count(*) AS row_count
      FROM raw_cells WHERE NOT ends_with(column_name, '_id') GROUP BY ALL)
JOIN label_columns USING (table_name, column_name)
JOIN readings USING (spelling)
