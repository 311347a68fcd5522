WITH held AS (
    SELECT aluno_id, 1 AS feature, 'escola_origem_' || coalesce(escola_origem, 'Não informado') AS term
    FROM student_features
    UNION ALL
    SELECT aluno_id, 2, 'canal_captacao_' || coalesce(canal_captacao, 'Não informado')
    FROM student_features
), terms AS (
    SELECT feature, term, (row_number() OVER (ORDER BY feature, term) - 1)::INTEGER AS term_index
    FROM held GROUP BY feature, term
)
SELECT aluno_id, terms.term, term_index, (held.term = terms.term)::INTEGER AS term_value
FROM held JOIN terms USING (feature)
