SELECT aluno_id, term,
       CASE WHEN min(term_value) OVER same_term = max(term_value) OVER same_term THEN 0
            ELSE (term_value - avg(term_value) OVER same_term) / stddev_pop(term_value) OVER same_term
       END AS z_value
FROM impute_median
WINDOW same_term AS (PARTITION BY term)
