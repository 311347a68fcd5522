SELECT registered, enrolled, has_attendance, has_results, admitted, count(*) AS students
FROM (SELECT bool_or(table_name = 'estudantes') AS registered,
             bool_or(table_name = 'matriculas') AS enrolled,
             bool_or(table_name = 'presencas_aulas') AS has_attendance,
             bool_or(table_name = 'resultados_sim') AS has_results,
             bool_or(table_name = 'aprovacoes') AS admitted
      FROM kept_cells WHERE column_name = 'aluno_id' GROUP BY spelling)
GROUP BY ALL
