SELECT record_id AS presenca_id,
       max(text_value) FILTER (column_name = 'aula_id') AS aula_id,
       max(text_value) FILTER (column_name = 'aluno_id') AS aluno_id,
       max(text_value) FILTER (column_name = 'status_presenca') AS status_presenca,
       max(number_value) FILTER (column_name = 'atraso_min') AS atraso_min,
       max(text_value) FILTER (column_name = 'justificativa') AS justificativa
FROM cleaned_cells
WHERE table_name = 'presencas_aulas'
GROUP BY record_id
