SELECT *, row_number() OVER (PARTITION BY table_name
                             ORDER BY row_count DESC, column_name, bad_text, bad_number)::INTEGER
              AS failure_rank
FROM validate_dataset
QUALIFY failure_rank <= 5
