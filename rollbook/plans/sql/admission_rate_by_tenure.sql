SELECT tenure_years, count(*) AS students, count(*) FILTER (admitted) AS admitted_students,
       round_even(1000 * admitted_students / students, 0) / 10 AS rate_pct,
       round_even(avg(enrolments) * 10, 0) / 10 AS mean_enrolments
FROM student_tenure
GROUP BY tenure_years
