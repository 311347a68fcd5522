-- Each result of a known exam, with the exam's subject and the student's outcome.
SELECT result.*, exam.materia, aluno_id IN (SELECT aluno_id FROM clean_admissions) AS admitted
FROM clean_results AS result JOIN clean_mock_exams AS exam USING (simulado_id)
