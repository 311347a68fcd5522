SELECT record_id AS matricula_id,
       max(text_value) FILTER (column_name = 'aluno_id') AS aluno_id,
       max(text_value) FILTER (column_name = 'oferta_id') AS oferta_id,
       max(integer_value) FILTER (column_name = 'ano') AS ano,
       max(text_value) FILTER (column_name = 'materia_declarada') AS materia_declarada,
       max(date_value) FILTER (column_name = 'data_matricula') AS data_matricula,
       max(number_value) FILTER (column_name = 'bolsa_percentual') AS bolsa_percentual,
       max(text_value) FILTER (column_name = 'status_matricula') AS status_matricula,
       max(number_value) FILTER (column_name = 'nota_diagnostico') AS nota_diagnostico,
       max(text_value) FILTER (column_name = 'origem_captacao') AS origem_captacao
FROM cleaned_cells
WHERE table_name = 'matriculas'
GROUP BY record_id
