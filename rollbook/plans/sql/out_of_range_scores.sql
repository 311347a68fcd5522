SELECT table_name, linha, scores.record_id, coalesce(students.cell, '') AS aluno_id,
       scores.cell AS raw_text, as_number AS score
FROM read_cells AS scores JOIN raw_cells AS students USING (table_name, linha)
WHERE scores.column_name IN ('nota', 'nota_diagnostico') AND as_number NOT BETWEEN 0 AND 100
  AND students.column_name = 'aluno_id'
