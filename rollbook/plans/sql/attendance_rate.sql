SELECT aluno_id, count(*) AS records,
       count(*) FILTER (status_presenca IN ('Presente', 'Atrasado')) AS attended,
       attended / records AS attendance_rate
FROM clean_attendance
GROUP BY aluno_id
