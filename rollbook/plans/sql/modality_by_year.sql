SELECT ano,
       count(*) FILTER (modalidade = 'Presencial') AS presencial,
       count(*) FILTER (modalidade = 'Híbrido') AS hibrido,
       count(*) FILTER (modalidade = 'Online') AS online
FROM clean_offerings
WHERE ano IS NOT NULL AND modalidade IS NOT NULL
GROUP BY ALL
