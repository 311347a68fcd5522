SELECT column_name, count(*) FILTER (coalesce(cell, '') = '') AS blank_cells,
       row_number() OVER (ORDER BY blank_cells DESC, column_name)::INTEGER AS blank_rank
FROM raw_cells
WHERE table_name = 'matriculas'
GROUP BY column_name
QUALIFY blank_rank <= 8
