SELECT cpf_ficticio, count(*) AS students, min(aluno_id) AS first_id, max(aluno_id) AS last_id
FROM clean_students
WHERE cpf_ficticio IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
