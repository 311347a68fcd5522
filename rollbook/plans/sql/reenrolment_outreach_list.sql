SELECT aluno_id, max(ano) AS last_year, count(DISTINCT ano) AS years_enrolled,
       nome_aluno, email_aluno, telefone
FROM clean_enrolments LEFT JOIN clean_students USING (aluno_id)
WHERE ano BETWEEN 2021 AND 2025 AND aluno_id NOT IN (SELECT aluno_id FROM clean_admissions)
GROUP BY ALL
