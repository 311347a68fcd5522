SELECT materia, count(*) AS scores, round_even(avg(nota) * 10, 0) / 10 AS mean_score,
       round_even(stddev_samp(nota) * 10, 0) / 10 AS std_score
FROM subject_results
WHERE materia IS NOT NULL AND nota IS NOT NULL
GROUP BY ALL
