SELECT record_id AS aluno_id,
       max(text_value) FILTER (column_name = 'nome_aluno') AS nome_aluno,
       max(text_value) FILTER (column_name = 'cpf_ficticio') AS cpf_ficticio,
       max(text_value) FILTER (column_name = 'email_aluno') AS email_aluno,
       max(text_value) FILTER (column_name = 'telefone') AS telefone,
       max(date_value) FILTER (column_name = 'data_nascimento') AS data_nascimento,
       max(text_value) FILTER (column_name = 'cidade') AS cidade,
       max(text_value) FILTER (column_name = 'escola_origem') AS escola_origem,
       max(date_value) FILTER (column_name = 'data_cadastro') AS data_cadastro,
       max(text_value) FILTER (column_name = 'canal_captacao') AS canal_captacao
FROM cleaned_cells
WHERE table_name = 'estudantes'
GROUP BY record_id
