SELECT record_id AS resultado_id,
       max(text_value) FILTER (column_name = 'simulado_id') AS simulado_id,
       max(text_value) FILTER (column_name = 'aluno_id') AS aluno_id,
       max(integer_value) FILTER (column_name = 'ano') AS ano,
       max(text_value) FILTER (column_name = 'status_realizacao') AS status_realizacao,
       max(number_value) FILTER (column_name = 'nota') AS nota,
       max(integer_value) FILTER (column_name = 'acertos') AS acertos,
       max(number_value) FILTER (column_name = 'tempo_finalizacao_min') AS tempo_finalizacao_min,
       max(time_value) FILTER (column_name = 'inicio_simulado') AS inicio_simulado,
       max(text_value) FILTER (column_name = 'dispositivo') AS dispositivo,
       max(integer_value) FILTER (column_name = 'tentativas') AS tentativas,
       max(text_value) FILTER (column_name = 'unidade_aplicacao') AS unidade_aplicacao
FROM cleaned_cells
WHERE table_name = 'resultados_sim'
GROUP BY record_id
