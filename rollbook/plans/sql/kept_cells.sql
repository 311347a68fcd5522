-- The cells of the records that count: not marked as duplicates, and first in the file per key.
WITH unmarked AS (
    SELECT table_name, record_id, linha
    FROM read_cells
    GROUP BY ALL
    HAVING NOT bool_or(column_name = 'chamada' AND match_key = 'cadastro duplicado')
), firsts AS (
    SELECT table_name, min(linha) AS linha FROM unmarked GROUP BY table_name, record_id
)
SELECT * FROM read_cells JOIN firsts USING (table_name, linha)
