-- For deletion requests of every person, the non-cascading references that block them.
WITH p AS (SELECT id AS person_id, student_id, instructor_id FROM person)
SELECT p.person_id, 'student_booking' AS blocking_table, count(*) AS "references"
FROM p JOIN student_booking b ON b.student_id = p.student_id GROUP BY p.person_id
UNION ALL
SELECT p.person_id, 'rentals', count(*) FROM p JOIN rentals r ON r.student_id = p.student_id GROUP BY p.person_id
UNION ALL
SELECT p.person_id, 'lesson_session', count(*) FROM p JOIN lesson_session s ON s.instructor_id = p.instructor_id
GROUP BY p.person_id
