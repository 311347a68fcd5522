SELECT table_name, record_id, professor_id, given_name, nome_professor AS registered_name
FROM (SELECT table_name, record_id,
             max(spelling) FILTER (column_name = 'professor_id') AS professor_id,
             max(as_name) FILTER (column_name = 'professor_nome_informado') AS given_name
      FROM kept_cells WHERE table_name IN ('ofertas_curso', 'simulados') GROUP BY ALL)
JOIN clean_teachers USING (professor_id)
WHERE given_name <> nome_professor
