WITH batches AS (
    SELECT * FROM resumo QUALIFY linha = min(linha) OVER (PARTITION BY coalesce(lote_id, ''))
), declared AS (
    SELECT lower(named.squished) AS table_name, sum(counted.as_integer)::BIGINT AS declared_rows
    FROM batches
    JOIN readings AS named ON named.spelling = tabela
    JOIN readings AS counted ON counted.spelling = linhas_declaradas
    GROUP BY ALL
)
SELECT table_name, actual_rows, declared_rows,
       CASE WHEN actual_rows >= declared_rows THEN 'complete'
            WHEN actual_rows < declared_rows THEN 'truncated'
            ELSE 'undeclared' END AS status
FROM (SELECT table_name, count(DISTINCT linha) AS actual_rows FROM raw_cells GROUP BY ALL)
LEFT JOIN declared USING (table_name)
