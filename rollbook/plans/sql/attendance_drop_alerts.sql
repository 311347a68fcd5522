WITH months AS (
    SELECT aluno_id, date_trunc('month', data_aula)::DATE AS month_start, count(*) AS records,
           count(*) FILTER (status_presenca IN ('Presente', 'Atrasado')) AS attended
    FROM clean_attendance JOIN clean_classes USING (aula_id)
    GROUP BY ALL
)
SELECT later.aluno_id, later.month_start, later.records, later.attended / later.records AS attendance_rate,
       earlier.records AS previous_records, earlier.attended / earlier.records AS previous_rate
FROM months AS later
JOIN months AS earlier
    ON earlier.aluno_id = later.aluno_id AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
WHERE later.attended * earlier.records < earlier.attended * later.records
