WITH figures AS (
    SELECT 'attendance_pct' AS measure, admitted, 100 * attendance_rate AS figure FROM student_attendance
    UNION ALL
    SELECT 'enrolments', admitted, enrolments FROM student_tenure
), fenced AS (
    SELECT *, quantile_cont(figure, [0.25, 0.5, 0.75]) OVER (PARTITION BY measure, admitted) AS q,
           figure BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM figures
)
SELECT measure, admitted, count(*) AS students, q[1] AS q1, q[2] AS q2, q[3] AS q3,
       least(min(figure) FILTER (inside), q1) AS whisker_low,
       greatest(max(figure) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY measure, admitted, q
