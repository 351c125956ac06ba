-- Ensembles from 2025-06-01 00:00 for seven days, grouped by start, genre and capacity, with seat labels.
WITH w AS (
  SELECT d.session_id, s.start_time, g.name AS genre, d.max_nr_of_students
  FROM lesson_detail d
  JOIN lesson_session s ON s.id = d.session_id
  JOIN dimension_entry g ON g.kind = 'genre' AND g.id = d.genre_id
  WHERE d.kind = 'ensemble'
    AND s.start_time >= TIMESTAMP '2025-06-01 00:00:00' AND s.start_time < TIMESTAMP '2025-06-08 00:00:00'),
b AS (SELECT session_id, count(*) AS n FROM student_booking GROUP BY session_id),
grp AS (
  SELECT start_time, genre, max_nr_of_students, sum(coalesce(b.n, 0)) AS booked
  FROM w LEFT JOIN b USING (session_id) GROUP BY 1, 2, 3)
SELECT strftime(start_time, '%a') AS day, start_time, genre, max_nr_of_students,
       CAST(max_nr_of_students - booked AS BIGINT) AS free_seats,
       CASE WHEN max_nr_of_students - booked = 0 THEN 'No Seats'
            WHEN max_nr_of_students - booked IN (1, 2) THEN '1 or 2 Seats'
            ELSE 'Many Seats' END AS availability
FROM grp ORDER BY genre, start_time, max_nr_of_students
