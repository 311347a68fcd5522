-- The Mann-Whitney statistic, from mid-ranks. Students without the feature rank last and do not count.
WITH ranked AS (
    SELECT feature, CASE WHEN figure IS NOT NULL THEN aprovado END AS outcome,
           rank() OVER (PARTITION BY feature ORDER BY round(figure, 9) NULLS LAST)
               + (count(*) OVER (PARTITION BY feature, round(figure, 9)) - 1) / 2 AS mid_rank
    FROM numeric_features
)
SELECT feature, count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
       (sum(mid_rank) FILTER (outcome = 1) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY feature
