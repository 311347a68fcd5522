SELECT aprovado = 1 AS admitted, count(*) AS students,
       round_even(avg(nota_sim_media) * 100, 0) / 100 AS mean_mock_score,
       round_even(avg(nota_diag_media) * 100, 0) / 100 AS mean_diagnostic,
       round_even(avg(n_matriculas) * 100, 0) / 100 AS mean_enrolments
FROM student_features
WHERE n_matriculas IS NOT NULL
GROUP BY ALL
