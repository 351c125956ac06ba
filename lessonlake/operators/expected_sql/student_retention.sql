-- Students active in a month, by the month they began in, up to 2025-06-01.
WITH a AS (SELECT DISTINCT b.student_id, CAST(date_trunc('month', s.start_time) AS DATE) AS month
           FROM student_booking b JOIN lesson_session s ON s.id = b.session_id
           WHERE s.start_time < TIMESTAMP '2025-06-01 00:00:00'),
f AS (SELECT student_id, min(month) AS cohort_month FROM a GROUP BY student_id),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INT) AS months_later,
       count(*) AS active_students, any_value(n.cohort_size) AS cohort_size
FROM a JOIN f USING (student_id) JOIN n USING (cohort_month)
GROUP BY 1, 2
