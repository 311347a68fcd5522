SELECT materia, count(*) AS offerings, avg(preco_lista) AS mean_price
FROM clean_offerings
WHERE materia IS NOT NULL
GROUP BY ALL
