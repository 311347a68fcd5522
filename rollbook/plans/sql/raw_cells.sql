-- Every text cell of the nine raw tables, with the table, position and key of its record.
SELECT 'professores' AS table_name, *
FROM (SELECT coalesce(professor_id, '') AS record_id, * FROM professores)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, linha))))
UNION ALL
SELECT 'estudantes', *
FROM (SELECT coalesce(aluno_id, '') AS record_id, * FROM estudantes)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, linha))))
UNION ALL
SELECT 'ofertas_curso', *
FROM (SELECT coalesce(oferta_id, '') AS record_id, * FROM ofertas_curso)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, linha))))
UNION ALL
SELECT 'matriculas', *
FROM (SELECT coalesce(matricula_id, '') AS record_id, * FROM matriculas)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, linha))))
UNION ALL
SELECT 'aprovacoes', *
FROM (SELECT coalesce(aprovacao_id, '') AS record_id, * FROM aprovacoes)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, linha))))
UNION ALL
SELECT 'simulados', *
FROM (SELECT coalesce(simulado_id, '') AS record_id, * FROM simulados)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, linha))))
UNION ALL
SELECT 'resultados_sim', *
FROM (SELECT coalesce(resultado_id, '') AS record_id, * FROM resultados_sim)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, linha))))
UNION ALL
SELECT 'aulas', *
FROM (SELECT coalesce(aula_id, '') AS record_id, * FROM aulas)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, linha))))
UNION ALL
SELECT 'presencas_aulas', *
FROM (SELECT coalesce(presenca_id, '') AS record_id, * FROM presencas_aulas)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, linha))))
