SELECT count(*) FILTER (modalidade_vaga IN ('PPI', 'PCD', 'Cota escola pública')) AS quota_admissions,
       count(*) FILTER (modalidade_vaga = 'Ampla concorrência') AS open_admissions
FROM clean_admissions
