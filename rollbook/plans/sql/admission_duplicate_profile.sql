WITH cells AS (SELECT coalesce(COLUMNS(* EXCLUDE (linha)), '') FROM aprovacoes)
SELECT count(*) AS raw_rows,
       count(*) - count(DISTINCT (aluno_id, universidade, curso_aprovado, ano_vestibular)) AS surplus_rows,
       count(*) FILTER (chamada = 'Cadastro duplicado?') AS marked_rows,
       (SELECT count(*) FROM (SELECT aluno_id FROM cells GROUP BY ALL HAVING count(*) > 1))
           AS repeat_students
FROM cells
