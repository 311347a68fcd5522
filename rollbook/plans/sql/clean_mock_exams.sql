SELECT record_id AS simulado_id,
       max(text_value) FILTER (column_name = 'professor_id') AS professor_id,
       max(integer_value) FILTER (column_name = 'ano') AS ano,
       max(date_value) FILTER (column_name = 'data_simulado') AS data_simulado,
       max(text_value) FILTER (column_name = 'materia') AS materia,
       max(text_value) FILTER (column_name = 'dificuldade') AS dificuldade,
       max(text_value) FILTER (column_name = 'tipo_simulado') AS tipo_simulado,
       max(text_value) FILTER (column_name = 'tema') AS tema,
       max(integer_value) FILTER (column_name = 'total_questoes') AS total_questoes,
       max(integer_value) FILTER (column_name = 'tempo_limite_min') AS tempo_limite_min
FROM cleaned_cells
WHERE table_name = 'simulados'
GROUP BY record_id
