SELECT aluno_id, count(DISTINCT ano) AS tenure_years, count(*) AS enrolments,
       aluno_id IN (SELECT aluno_id FROM clean_admissions) AS admitted
FROM clean_enrolments
GROUP BY aluno_id
