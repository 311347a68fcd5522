-- Each distinct spelling outside the id columns, read in every way that a column may ask for.
WITH squished AS (
    SELECT spelling,
           trim(regexp_replace(spelling, '[\s\x0b\x1c-\x1f\x{85}\pZ]+', ' ', 'g')) AS squished
    FROM (SELECT DISTINCT coalesce(cell, '') AS spelling
          FROM raw_cells WHERE NOT ends_with(column_name, '_id')
          UNION SELECT coalesce(unnest([tabela, linhas_declaradas]), '') FROM resumo)
), parts AS (
    SELECT *,
           -- DuckDB has no NFKD, so the ordinal signs and ligatures of Portuguese text are named.
           strip_accents(replace(replace(translate(lower(squished), 'ªº', 'ao'), 'ﬁ', 'fi'), 'ﬂ', 'fl'))
               AS plain,
           string_split(squished, '') AS characters,
           CASE WHEN regexp_full_match(squished, '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?')
                THEN try_cast(replace(squished, ',', '.') AS DOUBLE) END AS figure,
           split_part(squished, ' ', 1) AS first_word,
           list_transform(regexp_split_to_array(first_word, '[-/]'),
                          lambda field: try_cast(field AS INTEGER)) AS fields,
           regexp_extract(split_part(squished, ' ', 2), '^(\d{1,2}):(\d{2})', ['h', 'm']) AS clock
    FROM squished
), dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(first_word, '\d{4}[-/]\d{1,2}[-/]\d{1,2}') THEN fields
                WHEN NOT regexp_full_match(first_word, '\d{1,2}[-/]\d{1,2}[-/]\d{4}') THEN NULL
                WHEN fields[1] <= 12 AND fields[2] > 12 THEN [fields[3], fields[1], fields[2]]
                ELSE [fields[3], fields[2], fields[1]] END AS ymd
    FROM parts
)
SELECT spelling,
       squished,
       nullif(squished, '') AS as_text,
       trim(regexp_replace(regexp_replace(plain, '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g')) AS match_key,
       coalesce(array_to_string(list_transform(characters, lambda c, i:
           CASE WHEN i > 1 AND regexp_matches(characters[i - 1], '[\p{Lu}\p{Ll}\p{Lt}ªº]') THEN lower(c)
                WHEN c = 'ﬁ' THEN 'Fi' ELSE upper(c) END), ''), '') AS as_name,
       CASE WHEN isfinite(figure) THEN figure END AS as_number,
       try_cast(round_even(as_number, 0) AS BIGINT) AS as_integer,
       CASE WHEN ymd[1] > 0 THEN try_cast(printf('%04d-%02d-%02d', ymd[1], ymd[2], ymd[3]) AS DATE) END
           AS as_date,
       as_date + to_minutes(coalesce(try_cast(clock.h AS INTEGER) * 60 + try_cast(clock.m AS INTEGER), 0))
           AS as_timestamp,
       first_word,
       fields
FROM dated
