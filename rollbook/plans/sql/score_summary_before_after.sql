SELECT layer, count(nota) AS scores, avg(nota) AS mean_score, stddev_samp(nota) AS std_score,
       min(nota) AS min_score, quantile_cont(nota, 0.25) AS q1, median(nota) AS median_score,
       quantile_cont(nota, 0.75) AS q3, max(nota) AS max_score, count(*) FILTER (nota > 100) AS above_100
FROM (SELECT 'raw' AS layer, CASE WHEN NOT contains(spelling, ',') THEN as_number END AS nota
      FROM read_cells WHERE column_name = 'nota'
      UNION ALL
      SELECT 'cleaned', nota FROM clean_results)
GROUP BY ALL
