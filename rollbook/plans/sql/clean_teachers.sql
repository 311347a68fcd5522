SELECT record_id AS professor_id,
       max(text_value) FILTER (column_name = 'nome_professor') AS nome_professor,
       max(text_value) FILTER (column_name = 'email_professor') AS email_professor,
       max(text_value) FILTER (column_name = 'materia_principal') AS materia_principal,
       max(text_value) FILTER (column_name = 'materias_ensina') AS materias_ensina,
       max(date_value) FILTER (column_name = 'data_contratacao') AS data_contratacao,
       max(text_value) FILTER (column_name = 'status_professor') AS status_professor,
       max(text_value) FILTER (column_name = 'unidade_base') AS unidade_base,
       max(integer_value) FILTER (column_name = 'carga_horaria_semanal') AS carga_horaria_semanal,
       max(text_value) FILTER (column_name = 'observacoes') AS observacoes
FROM cleaned_cells
WHERE table_name = 'professores'
GROUP BY record_id
