WITH entries AS (
    SELECT aluno_id, min(ano) AS entry_year
    FROM clean_enrolments WHERE ano BETWEEN 2021 AND 2025 GROUP BY ALL
), paths AS (
    SELECT entry_year,
           (SELECT min(ano_vestibular) FROM clean_admissions AS admission
            WHERE admission.aluno_id = entries.aluno_id AND ano_vestibular >= entry_year) AS admission_year,
           count(*) OVER (PARTITION BY entry_year) AS cohort_students
    FROM entries
)
SELECT entry_year, admission_year, count(*) AS students, cohort_students,
       count(*) / cohort_students AS cohort_share
FROM paths
GROUP BY entry_year, admission_year, cohort_students
