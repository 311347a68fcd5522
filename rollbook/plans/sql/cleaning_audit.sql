WITH records AS (
    SELECT table_name, record_id, linha,
           bool_or(column_name = 'chamada' AND match_key = 'cadastro duplicado') AS marked
    FROM read_cells GROUP BY ALL
)
SELECT table_name, 'repeated_key' AS rule_name, count(*) - count(DISTINCT record_id) AS row_count
FROM records WHERE NOT marked GROUP BY table_name
UNION ALL
SELECT 'aprovacoes', 'marked_duplicate', count(*) FROM records WHERE marked
UNION ALL
SELECT table_name, 'score_out_of_range', count(linha)
FROM (VALUES ('matriculas'), ('resultados_sim')) AS scored (table_name)
LEFT JOIN out_of_range_scores USING (table_name) GROUP BY table_name
UNION ALL
SELECT 'resultados_sim', 'correct_over_questions', count(*) FROM results_over_limits WHERE over_questions
UNION ALL
SELECT 'resultados_sim', 'time_over_limit', count(*) FROM results_over_limits WHERE over_time
UNION ALL
SELECT table_name, 'teacher_name_differs', count(record_id)
FROM (VALUES ('ofertas_curso'), ('simulados')) AS naming (table_name)
LEFT JOIN teacher_name_mismatches USING (table_name) GROUP BY table_name
