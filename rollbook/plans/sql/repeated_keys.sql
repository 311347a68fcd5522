SELECT table_name, record_id, count(*) AS records, min(linha) AS first_linha, max(linha) AS last_linha,
       count(DISTINCT content) AS versions
FROM (SELECT table_name, record_id, linha, list(coalesce(cell, '') ORDER BY column_name) AS content
      FROM raw_cells GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
