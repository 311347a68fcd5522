SELECT aluno_id, ano, nota, (status_realizacao = 'Finalizado')::INTEGER AS finished FROM clean_results
UNION ALL BY NAME
SELECT aluno_id, ano, (status_presenca IN ('Presente', 'Atrasado'))::INTEGER AS attended
FROM clean_attendance JOIN clean_classes USING (aula_id)
UNION ALL BY NAME
SELECT aluno_id, ano, nota_diagnostico, bolsa_percentual, 1 AS enrolled FROM clean_enrolments
