-- The bounds, both included, that the data contract sets for numeric columns.
SELECT * FROM (VALUES
    ('ano', 2021, 2025), ('ano_vestibular', 2021, 2025), ('carga_horaria_semanal', 0, 80),
    ('bolsa_percentual', 0, 100), ('nota_diagnostico', 0, 100), ('nota', 0, 100),
    ('nota_final_vestibular', 0, 1000), ('total_questoes', 1, 300), ('tempo_limite_min', 1, 600),
    ('preco_lista', 0, NULL), ('acertos', 0, NULL), ('atraso_min', 0, NULL)
) AS ranges (column_name, low, high)
