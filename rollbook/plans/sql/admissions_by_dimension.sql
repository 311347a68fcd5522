SELECT column_name AS dimension, label, count(*) AS admissions
FROM kept_cells
WHERE column_name IN ('universidade', 'modalidade_vaga', 'chamada') AND label IS NOT NULL
GROUP BY ALL
