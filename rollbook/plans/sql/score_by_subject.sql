SELECT materia, round(avg(nota), 1) AS mean_score, count(nota) AS scores
FROM subject_results
GROUP BY ALL
HAVING scores > 0
