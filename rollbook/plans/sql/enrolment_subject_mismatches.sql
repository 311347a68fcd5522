SELECT matricula_id, oferta_id, materia_declarada, materia
FROM clean_enrolments JOIN clean_offerings USING (oferta_id)
WHERE materia_declarada <> materia
