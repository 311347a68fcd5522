SELECT * REPLACE (round(rate_pct, 1) AS rate_pct, round(mean_final_score, 1) AS mean_final_score)
FROM yearly_counts
WHERE admitted_students IS NOT NULL
