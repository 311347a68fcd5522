SELECT spelling AS aluno_id, bool_or(table_name = 'aprovacoes')::INTEGER AS aprovado
FROM kept_cells
WHERE column_name = 'aluno_id'
GROUP BY spelling
HAVING bool_or(table_name IN ('matriculas', 'presencas_aulas', 'resultados_sim'))
