SELECT aluno_id IN (SELECT aluno_id FROM clean_admissions) AS admitted, count(*) AS students,
       round_even(avg(progress) * 100, 0) / 100 AS mean_progress
FROM first_last_scores
WHERE scores >= 5
GROUP BY 1
