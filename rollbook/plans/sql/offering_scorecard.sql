WITH enrolment AS (
    SELECT oferta_id, count(matricula_id) AS enrolments,
           count(*) FILTER (status_matricula = 'Cancelada') AS cancelled,
           count(DISTINCT aluno_id) AS students,
           count(DISTINCT aluno_id) FILTER (admitted) AS admitted_students
    FROM clean_offerings
    LEFT JOIN clean_enrolments USING (oferta_id)
    LEFT JOIN student_tenure USING (aluno_id)
    GROUP BY ALL
), teaching AS (
    SELECT oferta_id, count(DISTINCT aula_id) AS classes, count(presenca_id) AS attendance_records,
           avg((status_presenca IN ('Presente', 'Atrasado'))::INTEGER) AS attendance_rate
    FROM clean_offerings
    LEFT JOIN clean_classes USING (oferta_id)
    LEFT JOIN clean_attendance USING (aula_id)
    GROUP BY ALL
)
SELECT oferta_id, ano, materia, nome_professor,
       enrolment.* EXCLUDE (oferta_id), teaching.* EXCLUDE (oferta_id)
FROM clean_offerings
LEFT JOIN clean_teachers USING (professor_id)
JOIN enrolment USING (oferta_id)
JOIN teaching USING (oferta_id)
