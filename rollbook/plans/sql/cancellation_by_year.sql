SELECT ano, count(*) AS enrolments, count(*) FILTER (status_matricula = 'Cancelada') AS cancelled,
       round_even(1000 * cancelled / enrolments, 0) / 10 AS cancelled_pct
FROM clean_enrolments
WHERE ano IS NOT NULL
GROUP BY ano
