SELECT coalesce(canal_captacao, 'Não informado') AS canal_captacao, count(*) AS students,
       count(*) FILTER (admitted) AS admitted_students, avg(admitted::INTEGER) AS admission_rate
FROM student_tenure LEFT JOIN clean_students USING (aluno_id)
GROUP BY ALL
