SELECT record_id AS oferta_id,
       max(text_value) FILTER (column_name = 'professor_id') AS professor_id,
       max(integer_value) FILTER (column_name = 'ano') AS ano,
       max(text_value) FILTER (column_name = 'turma') AS turma,
       max(text_value) FILTER (column_name = 'turno') AS turno,
       max(text_value) FILTER (column_name = 'unidade') AS unidade,
       max(text_value) FILTER (column_name = 'materia') AS materia,
       max(text_value) FILTER (column_name = 'modalidade') AS modalidade,
       max(integer_value) FILTER (column_name = 'carga_horaria_total') AS carga_horaria_total,
       max(integer_value) FILTER (column_name = 'preco_lista') AS preco_lista,
       max(date_value) FILTER (column_name = 'data_inicio') AS data_inicio,
       max(date_value) FILTER (column_name = 'data_fim') AS data_fim
FROM cleaned_cells
WHERE table_name = 'ofertas_curso'
GROUP BY record_id
