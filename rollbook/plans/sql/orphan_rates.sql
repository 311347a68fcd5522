WITH parents (column_name, parent_table) AS (VALUES
    ('professor_id', 'professores'), ('aluno_id', 'estudantes'), ('oferta_id', 'ofertas_curso'),
    ('simulado_id', 'simulados'), ('aula_id', 'aulas')
), ids AS (
    SELECT table_name, column_name, parent_table, spelling AS id,
           NOT bool_or(table_name = parent_table) OVER (PARTITION BY column_name, spelling) AS orphan
    FROM kept_cells JOIN parents USING (column_name)
)
SELECT table_name, column_name, parent_table, count(*) AS row_count,
       count(*) FILTER (orphan) AS orphan_rows,
       count(DISTINCT id) FILTER (orphan) AS orphan_ids,
       orphan_rows / row_count AS orphan_share
FROM ids
WHERE table_name <> parent_table
GROUP BY table_name, column_name, parent_table
