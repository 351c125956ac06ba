-- Instructors with more than 8 sessions in June 2025 (the month of 2025-06-01 00:00), busiest first.
WITH c AS (
  SELECT instructor_id, count(*) AS n FROM lesson_session
  WHERE instructor_id IS NOT NULL
    AND start_time >= TIMESTAMP '2025-06-01 00:00:00' AND start_time < TIMESTAMP '2025-07-01 00:00:00'
  GROUP BY instructor_id HAVING count(*) > 8),
p AS (SELECT DISTINCT instructor_id, first_name, last_name FROM person WHERE instructor_id IS NOT NULL)
SELECT c.instructor_id, p.first_name, p.last_name, c.n AS nr_of_lessons
FROM c JOIN p USING (instructor_id)
ORDER BY nr_of_lessons DESC, instructor_id, first_name, last_name
