SELECT band, band_order, count(*) AS students,
       round_even(avg(admitted::INTEGER) * 1000, 0) / 1000 AS admission_rate
FROM student_tenure
JOIN (VALUES ('≤8', 1, 1, 8), ('9–10', 2, 9, 10), ('11–12', 3, 11, 12), ('13+', 4, 13, 99))
    AS bands (band, band_order, low, high) ON enrolments BETWEEN low AND high
WHERE tenure_years = 1
GROUP BY ALL
