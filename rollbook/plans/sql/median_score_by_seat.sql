SELECT modalidade_vaga, count(nota_final_vestibular) AS scores,
       round_even(median(nota_final_vestibular) * 10, 0) / 10 AS median_score
FROM clean_admissions
GROUP BY ALL
