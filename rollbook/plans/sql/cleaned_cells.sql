-- Every cell of the cleaned tables: its type, and its value in the column for that type.
WITH typed AS (
    SELECT *,
           CASE WHEN column_name = 'inicio_simulado' THEN 'timestamp_ntz'
                WHEN starts_with(column_name, 'data_') THEN 'date'
                WHEN column_name IN ('ano', 'ano_vestibular', 'carga_horaria_semanal',
                                     'carga_horaria_total', 'preco_lista', 'total_questoes',
                                     'tempo_limite_min', 'acertos', 'tentativas') THEN 'bigint'
                WHEN column_name IN ('bolsa_percentual', 'nota_diagnostico', 'nota_final_vestibular',
                                     'nota', 'tempo_finalizacao_min', 'duracao_min', 'atraso_min')
                    THEN 'double'
                ELSE 'string' END AS cleaned_type
    FROM kept_cells
    WHERE column_name <> 'professor_nome_informado'
), subject_items AS (
    SELECT spelling, item, place,
           trim(regexp_replace(item, '[\s\x0b\x1c-\x1f\x{85}\pZ]+', ' ', 'g')) AS tidy,
           trim(regexp_replace(strip_accents(replace(lower(tidy), 'ﬁ', 'fi')), '[^a-z0-9 ]', '', 'g'))
               AS item_key
    FROM (SELECT DISTINCT spelling FROM typed WHERE column_name = 'materias_ensina'),
         unnest(string_split(spelling, ';')) WITH ORDINALITY AS items (item, place)
), subject_lists AS (
    SELECT spelling,
           string_agg(CASE WHEN item_key = '' THEN item
                           WHEN item_key = 'mat' THEN 'Matemática'
                           ELSE coalesce(labels[list_position(match_keys, item_key)], tidy) END,
                      '; ' ORDER BY place) AS subjects
    FROM subject_items JOIN label_columns ON column_name = 'materia_principal'
    WHERE tidy <> ''
    GROUP BY spelling
)
SELECT table_name, column_name, record_id, linha, cleaned_type,
       CASE WHEN cleaned_type <> 'string' THEN NULL
            WHEN ends_with(column_name, '_id') THEN spelling
            WHEN kind IS NOT NULL THEN label
            WHEN starts_with(column_name, 'nome_') THEN as_name
            WHEN starts_with(column_name, 'email_') THEN lower(as_text)
            WHEN column_name = 'materias_ensina' THEN subjects
            WHEN column_name <> 'cpf_ficticio' THEN as_text
            WHEN regexp_full_match(spelling, '\D*(\d\D*){1,11}')
                THEN lpad(regexp_replace(spelling, '\D', '', 'g'), 11, '0') END AS text_value,
       CASE WHEN cleaned_type = 'bigint' THEN as_integer END AS integer_value,
       CASE WHEN cleaned_type <> 'double' THEN NULL
            WHEN column_name NOT IN ('nota', 'nota_diagnostico') OR as_number BETWEEN 0 AND 100
                THEN as_number END AS number_value,
       CASE WHEN cleaned_type = 'date' THEN as_date END AS date_value,
       CASE WHEN cleaned_type = 'timestamp_ntz' THEN as_timestamp END AS time_value,
       text_value IS NULL AND integer_value IS NULL AND number_value IS NULL
           AND date_value IS NULL AND time_value IS NULL AS is_null
FROM typed
LEFT JOIN label_columns USING (table_name, column_name)
LEFT JOIN subject_lists USING (spelling)
