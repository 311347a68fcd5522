SELECT table_name, column_name, raw_spellings, count(DISTINCT label) AS cleaned_labels,
       coalesce(list(DISTINCT label ORDER BY label) FILTER (label IS NOT NULL), []) AS label_list
FROM (SELECT table_name, column_name, count(*) AS raw_spellings FROM category_spellings GROUP BY ALL)
JOIN kept_cells USING (table_name, column_name)
GROUP BY ALL
