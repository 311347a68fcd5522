SELECT feature, count(cell) AS non_null, count(*) AS students,
       count(*) FILTER (aprovado = 1) AS positives, count(*) FILTER (aprovado = 0) AS negatives
FROM (SELECT aprovado, COLUMNS(* EXCLUDE (aluno_id, aprovado))::VARCHAR FROM student_features)
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (aprovado))))
GROUP BY ALL
