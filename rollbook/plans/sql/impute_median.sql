SELECT aluno_id, feature AS term, coalesce(figure, median(figure) OVER (PARTITION BY feature)) AS term_value
FROM numeric_features
QUALIFY term_value IS NOT NULL
UNION ALL
SELECT aluno_id, 'missingindicator_' || feature, (figure IS NULL)::DOUBLE
FROM numeric_features
QUALIFY bool_or(figure IS NULL) OVER (PARTITION BY feature)
