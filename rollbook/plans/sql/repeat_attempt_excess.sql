WITH one_year AS (SELECT avg(admitted::INTEGER) AS p FROM student_tenure WHERE tenure_years = 1)
SELECT tenure_years, students, rate_pct AS observed_pct,
       round_even(1000 * (1 - pow(1 - p, tenure_years)), 0) / 10 AS expected_pct,
       round(observed_pct - expected_pct, 1) AS excess_points
FROM admission_rate_by_tenure, one_year
WHERE tenure_years BETWEEN 1 AND 3
