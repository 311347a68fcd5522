WITH panels (panel, label, figures) AS (
    SELECT 'kpi', 'all', MAP {'students': students, 'admissions': admissions, 'enrolments': enrolments,
                              'first_year': first_year, 'last_year': last_year}
    FROM headline_kpis
    UNION ALL
    SELECT 'year', ano::VARCHAR, MAP {'enrolled_students': enrolled_students, 'rate_pct': rate_pct,
                                      'admitted_students': admitted_students,
                                      'mean_final_score': mean_final_score}
    FROM admission_rate_by_year
    UNION ALL
    SELECT 'attendance', if(admitted, 'Aprovado', 'Não aprovado'),
           MAP {'students': students, 'mean_pct': mean_pct}
    FROM attendance_by_outcome
    UNION ALL
    SELECT 'subject', materia, MAP {'mean_score': mean_score, 'scores': scores} FROM score_by_subject
    UNION ALL
    SELECT dimension, label, MAP {'admissions': admissions}
    FROM admissions_by_dimension WHERE dimension <> 'chamada'
    UNION ALL
    SELECT 'modality', ano::VARCHAR, MAP {'presencial': presencial, 'hibrido': hibrido, 'online': online}
    FROM modality_by_year
    UNION ALL
    SELECT 'tenure', tenure_years::VARCHAR, MAP {'students': students, 'rate_pct': rate_pct}
    FROM admission_rate_by_tenure
)
SELECT panel, label, unnest(map_keys(figures)) AS measure, unnest(map_values(figures)) AS figure
FROM panels
