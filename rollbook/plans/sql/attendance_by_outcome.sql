SELECT admitted, count(*) AS students,
       round_even(avg(attendance_rate) * 1000, 0) / 1000 AS mean_rate,
       round_even(median(attendance_rate) * 1000, 0) / 1000 AS median_rate,
       round_even(avg(attendance_rate) * 1000, 0) / 10 AS mean_pct
FROM student_attendance
GROUP BY ALL
