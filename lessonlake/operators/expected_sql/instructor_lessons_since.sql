-- Sessions per instructor from 2025-05-01 00:00 onward.
WITH c AS (
  SELECT instructor_id, count(*) AS n FROM lesson_session
  WHERE instructor_id IS NOT NULL AND start_time >= TIMESTAMP '2025-05-01 00:00:00'
  GROUP BY instructor_id),
p AS (SELECT DISTINCT instructor_id, first_name, last_name FROM person WHERE instructor_id IS NOT NULL)
SELECT c.instructor_id, p.first_name, p.last_name, c.n AS given_lessons
FROM c JOIN p USING (instructor_id)
ORDER BY given_lessons DESC, instructor_id, first_name, last_name
