SELECT materia, count(*) AS sittings, count(DISTINCT aluno_id) AS students,
       avg((status_realizacao = 'Finalizado')::INTEGER) AS completion_rate,
       avg(nota) FILTER (admitted) AS mean_score_admitted,
       avg(nota) FILTER (NOT admitted) AS mean_score_others
FROM subject_results
WHERE materia IS NOT NULL
GROUP BY ALL
