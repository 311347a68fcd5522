-- Distinct enrolled and admitted students per year, unrounded. A null year matches nothing.
SELECT ano, enrolled_students, admitted_students,
       100 * admitted_students / enrolled_students AS rate_pct, mean_final_score
FROM (SELECT ano_vestibular AS ano, count(DISTINCT aluno_id) AS admitted_students,
             avg(nota_final_vestibular) AS mean_final_score
      FROM clean_admissions GROUP BY ALL)
FULL JOIN (SELECT ano, count(DISTINCT aluno_id) AS enrolled_students FROM clean_enrolments GROUP BY ALL)
    USING (ano)
