-- One row per student and numeric feature, nulls included.
SELECT *
FROM (SELECT aluno_id, aprovado,
             COLUMNS(* EXCLUDE (aluno_id, aprovado, escola_origem, canal_captacao))::DOUBLE
      FROM student_features)
UNPIVOT INCLUDE NULLS (figure FOR feature IN (COLUMNS(* EXCLUDE (aluno_id, aprovado))))
