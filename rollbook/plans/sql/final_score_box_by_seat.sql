WITH fenced AS (
    SELECT modalidade_vaga, nota_final_vestibular AS score,
           quantile_cont(score, [0.25, 0.5, 0.75]) OVER (PARTITION BY modalidade_vaga) AS q,
           score BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM clean_admissions
    WHERE score IS NOT NULL
      AND modalidade_vaga IN ('Ampla concorrência', 'Cota escola pública', 'PCD', 'PPI')
)
SELECT modalidade_vaga, count(*) AS scores, q[1] AS q1, q[2] AS q2, q[3] AS q3,
       least(min(score) FILTER (inside), q1) AS whisker_low,
       greatest(max(score) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY modalidade_vaga, q
