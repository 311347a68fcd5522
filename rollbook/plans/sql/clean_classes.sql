SELECT record_id AS aula_id,
       max(text_value) FILTER (column_name = 'oferta_id') AS oferta_id,
       max(text_value) FILTER (column_name = 'professor_id') AS professor_id,
       max(integer_value) FILTER (column_name = 'ano') AS ano,
       max(date_value) FILTER (column_name = 'data_aula') AS data_aula,
       max(text_value) FILTER (column_name = 'materia') AS materia,
       max(text_value) FILTER (column_name = 'turma') AS turma,
       max(text_value) FILTER (column_name = 'tema_aula') AS tema_aula,
       max(number_value) FILTER (column_name = 'duracao_min') AS duracao_min,
       max(text_value) FILTER (column_name = 'modalidade_aula') AS modalidade_aula
FROM cleaned_cells
WHERE table_name = 'aulas'
GROUP BY record_id
