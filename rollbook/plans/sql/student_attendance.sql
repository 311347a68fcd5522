-- Each student's attendance rate beside their outcome.
SELECT *, aluno_id IN (SELECT aluno_id FROM clean_admissions) AS admitted FROM attendance_rate
