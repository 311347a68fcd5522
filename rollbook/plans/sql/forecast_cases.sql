SELECT aluno_id, cases.ano,
       avg(nota) AS nota_sim_media, nullif(count(finished), 0) AS n_simulados,
       avg(finished) AS taxa_finalizacao,
       avg(attended) AS taxa_presenca, nullif(count(attended), 0) AS n_presencas,
       nullif(count(enrolled), 0) AS n_matriculas, avg(nota_diagnostico) AS nota_diag_media,
       avg(bolsa_percentual) AS bolsa_media, escola_origem, canal_captacao, aprovado
FROM (SELECT aluno_id, ano, coalesce(bool_or(ano_vestibular = ano), false)::INTEGER AS aprovado
      FROM clean_enrolments LEFT JOIN clean_admissions USING (aluno_id)
      WHERE ano BETWEEN 2021 AND 2025
      GROUP BY aluno_id, ano
      HAVING bool_or(ano_vestibular < ano) IS NOT TRUE) AS cases
JOIN yearly_activity AS activity USING (aluno_id)
LEFT JOIN clean_students USING (aluno_id)
WHERE activity.ano <= cases.ano
GROUP BY ALL
