-- Group and ensemble detail rows booked below their minimum or above their maximum.
WITH b AS (SELECT session_id, count(DISTINCT student_id) AS n FROM student_booking GROUP BY session_id),
d AS (
  SELECT d.id AS detail_id, d.session_id, CAST(coalesce(b.n, 0) AS BIGINT) AS booked, d.min_nr_of_students,
         d.max_nr_of_students
  FROM lesson_detail d LEFT JOIN b USING (session_id)
  WHERE d.kind IN ('group', 'ensemble') AND d.min_nr_of_students IS NOT NULL AND d.max_nr_of_students IS NOT NULL)
SELECT *, 'below_min' AS violation FROM d WHERE booked < min_nr_of_students
UNION ALL
SELECT *, 'over_max' AS violation FROM d WHERE booked > max_nr_of_students
