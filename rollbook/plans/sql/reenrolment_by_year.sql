WITH student_years AS (SELECT DISTINCT aluno_id, ano FROM clean_enrolments),
followed AS (
    SELECT ano,
           EXISTS (SELECT 1 FROM clean_admissions AS admission
                   WHERE admission.aluno_id = this.aluno_id AND ano_vestibular <= this.ano) AS admitted_by_then,
           EXISTS (SELECT 1 FROM student_years AS later
                   WHERE later.aluno_id = this.aluno_id AND later.ano = this.ano + 1) AS returned
    FROM student_years AS this
    WHERE ano BETWEEN 2021 AND 2024
)
SELECT ano, admitted_by_then, count(*) AS students, count(*) FILTER (returned) AS returned_students,
       avg(returned::INTEGER) AS return_rate
FROM followed
GROUP BY ALL
