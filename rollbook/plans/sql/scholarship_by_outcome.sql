SELECT aprovado = 1 AS admitted, count(*) AS students, count(bolsa_media) AS students_with_value,
       round_even(avg(bolsa_media) * 10, 0) / 10 AS mean_scholarship
FROM student_features
WHERE n_matriculas IS NOT NULL
GROUP BY ALL
