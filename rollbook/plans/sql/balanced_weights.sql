SELECT aluno_id, aprovado,
       count(*) OVER () / (count(DISTINCT aprovado) OVER () * count(*) OVER (PARTITION BY aprovado)) AS weight
FROM active_students
