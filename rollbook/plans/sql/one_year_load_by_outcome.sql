SELECT admitted, count(*) AS students, round_even(avg(enrolments) * 100, 0) / 100 AS mean_enrolments
FROM student_tenure
WHERE tenure_years = 1
GROUP BY ALL
