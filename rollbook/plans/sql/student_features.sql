SELECT aluno_id, nota_sim_media, n_simulados, taxa_finalizacao,
       rates.attendance_rate AS taxa_presenca, rates.records AS n_presencas,
       n_matriculas, nota_diag_media, bolsa_media, escola_origem, canal_captacao, aprovado
FROM active_students
LEFT JOIN (SELECT aluno_id, avg(nota) AS nota_sim_media, count(*) AS n_simulados,
                  avg((status_realizacao = 'Finalizado')::INTEGER) AS taxa_finalizacao
           FROM clean_results GROUP BY ALL) USING (aluno_id)
LEFT JOIN attendance_rate AS rates USING (aluno_id)
LEFT JOIN (SELECT aluno_id, count(*) AS n_matriculas, avg(nota_diagnostico) AS nota_diag_media,
                  avg(bolsa_percentual) AS bolsa_media
           FROM clean_enrolments GROUP BY ALL) USING (aluno_id)
LEFT JOIN clean_students USING (aluno_id)
