SELECT aluno_id, first_admission_year,
       avg(nota) AS nota_sim_media, nullif(count(finished), 0) AS n_simulados,
       avg(finished) AS taxa_finalizacao,
       avg(attended) AS taxa_presenca, nullif(count(attended), 0) AS n_presencas,
       nullif(count(enrolled), 0) AS n_matriculas, avg(nota_diagnostico) AS nota_diag_media,
       avg(bolsa_percentual) AS bolsa_media,
       escola_origem, canal_captacao, coalesce(admitted, 0) AS aprovado
FROM yearly_activity
LEFT JOIN (SELECT aluno_id, min(ano_vestibular) AS first_admission_year, 1 AS admitted
           FROM clean_admissions GROUP BY aluno_id) USING (aluno_id)
LEFT JOIN clean_students USING (aluno_id)
WHERE ano IS NOT NULL AND (admitted IS NULL OR ano <= first_admission_year)
GROUP BY ALL
