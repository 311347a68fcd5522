WITH student_years AS (
    SELECT aluno_id, ano, count(*) AS records,
           avg((status_presenca IN ('Presente', 'Atrasado'))::INTEGER) AS rate
    FROM clean_attendance JOIN clean_classes USING (aula_id)
    WHERE ano IS NOT NULL
    GROUP BY ALL
)
SELECT ano,
       EXISTS (SELECT 1 FROM clean_admissions AS admission
               WHERE admission.aluno_id = student_years.aluno_id AND ano_vestibular = ano)
           AS admitted_that_year,
       count(*) AS students, sum(records)::BIGINT AS records, avg(rate) AS mean_rate
FROM student_years
GROUP BY 1, 2
