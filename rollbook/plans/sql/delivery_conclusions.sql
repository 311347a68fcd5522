SELECT (SELECT sum(row_count) FROM curate_dataset) AS cleaned_rows,
       (SELECT sum(invalid_rows) FROM curate_dataset) AS invalid_rows,
       (SELECT coalesce(sum(students), 0) FROM student_overlap
        WHERE enrolled AND has_attendance AND admitted) AS linked_students,
       (SELECT min(rate_pct) FROM admission_rate_by_year) AS min_rate_pct,
       (SELECT max(rate_pct) FROM admission_rate_by_year) AS max_rate_pct,
       (SELECT corr(admitted::INTEGER, attendance_rate) FROM student_attendance) AS attendance_r,
       count(*) AS subjects, min(mean_score) AS min_subject_score, max(mean_score) AS max_subject_score
FROM score_by_subject
WHERE materia IS NOT NULL
