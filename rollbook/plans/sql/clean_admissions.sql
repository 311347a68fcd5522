SELECT record_id AS aprovacao_id,
       max(text_value) FILTER (column_name = 'aluno_id') AS aluno_id,
       max(integer_value) FILTER (column_name = 'ano_vestibular') AS ano_vestibular,
       max(text_value) FILTER (column_name = 'universidade') AS universidade,
       max(text_value) FILTER (column_name = 'curso_aprovado') AS curso_aprovado,
       max(text_value) FILTER (column_name = 'modalidade_vaga') AS modalidade_vaga,
       max(text_value) FILTER (column_name = 'chamada') AS chamada,
       max(text_value) FILTER (column_name = 'bolsa_aprovacao') AS bolsa_aprovacao,
       max(date_value) FILTER (column_name = 'data_resultado') AS data_resultado,
       max(number_value) FILTER (column_name = 'nota_final_vestibular') AS nota_final_vestibular,
       max(text_value) FILTER (column_name = 'campus') AS campus
FROM cleaned_cells
WHERE table_name = 'aprovacoes'
GROUP BY record_id
