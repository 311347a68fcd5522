-- Every raw cell with its readings and, in a label column, its label.
SELECT cells.*, readings.* EXCLUDE (spelling), category_spellings.label
FROM (SELECT *, coalesce(cell, '') AS spelling FROM raw_cells) AS cells
LEFT JOIN readings USING (spelling)
LEFT JOIN category_spellings USING (table_name, column_name, spelling)
