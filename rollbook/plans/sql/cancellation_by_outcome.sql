SELECT admitted, count(*) AS students, round_even(avg(cancelled) * 1000, 0) / 10 AS mean_cancelled_pct
FROM (SELECT aluno_id, avg((status_matricula = 'Cancelada')::INTEGER) AS cancelled
      FROM clean_enrolments GROUP BY ALL)
JOIN student_tenure USING (aluno_id)
GROUP BY ALL
