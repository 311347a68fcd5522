SELECT status_matricula, count(*) AS enrolments,
       round_even(count(*) / sum(count(*)) OVER () * 1000, 0) / 1000 AS share
FROM clean_enrolments
GROUP BY status_matricula
