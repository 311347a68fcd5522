SELECT linha, coalesce(resultado_id, '') AS resultado_id, exam.simulado_id,
       correct.as_integer AS acertos, total_questoes,
       taken.as_number AS tempo_finalizacao_min, tempo_limite_min,
       coalesce(correct.as_integer > total_questoes, false) AS over_questions,
       coalesce(taken.as_number > tempo_limite_min, false) AS over_time
FROM resultados_sim AS result
JOIN clean_mock_exams AS exam ON exam.simulado_id = coalesce(result.simulado_id, '')
LEFT JOIN readings AS correct ON correct.spelling = result.acertos
LEFT JOIN readings AS taken ON taken.spelling = result.tempo_finalizacao_min
WHERE over_questions OR over_time
