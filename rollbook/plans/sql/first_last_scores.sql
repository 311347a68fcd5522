SELECT aluno_id, count(*) AS scores,
       first(nota ORDER BY inicio_simulado NULLS LAST, resultado_id) AS first_score,
       last(nota ORDER BY inicio_simulado NULLS LAST, resultado_id) AS last_score,
       last_score - first_score AS progress
FROM clean_results
WHERE nota IS NOT NULL
GROUP BY aluno_id
