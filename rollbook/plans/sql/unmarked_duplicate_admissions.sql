SELECT aluno_id, universidade, curso_aprovado, ano_vestibular,
       count(*) AS admissions, min(aprovacao_id) AS first_id, max(aprovacao_id) AS last_id
FROM clean_admissions
WHERE universidade IS NOT NULL AND curso_aprovado IS NOT NULL AND ano_vestibular IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
