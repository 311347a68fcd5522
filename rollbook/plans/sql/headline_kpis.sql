SELECT (SELECT count(*) FROM clean_students) AS students,
       count(*) AS admissions,
       (SELECT count(*) FROM clean_enrolments) AS enrolments,
       min(ano_vestibular) AS first_year,
       max(ano_vestibular) AS last_year,
       (SELECT count(*) > 500 FROM clean_students) AS full_dataset
FROM clean_admissions
