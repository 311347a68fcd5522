SELECT * REPLACE (round_even(rate_pct * 10, 0) / 10 AS rate_pct,
                  round_even(mean_final_score * 10, 0) / 10 AS mean_final_score)
FROM yearly_counts
WHERE ano IS NOT NULL
