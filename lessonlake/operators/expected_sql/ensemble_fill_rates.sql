-- Ensemble fill per genre and month for sessions started before 2025-06-01 00:00.
WITH b AS (SELECT session_id, count(DISTINCT student_id) AS n FROM student_booking GROUP BY session_id),
r AS (
  SELECT g.name AS genre, CAST(date_trunc('month', s.start_time) AS DATE) AS month, d.max_nr_of_students,
         coalesce(b.n, 0) AS booked
  FROM lesson_session s
  JOIN lesson_detail d ON d.session_id = s.id AND d.kind = 'ensemble'
  JOIN dimension_entry g ON g.kind = 'genre' AND g.id = d.genre_id
  LEFT JOIN b ON b.session_id = s.id
  WHERE s.start_time < TIMESTAMP '2025-06-01 00:00:00')
SELECT genre, month, count(*) AS ensembles, CAST(coalesce(sum(max_nr_of_students), 0) AS BIGINT) AS seats,
       CAST(sum(booked) AS BIGINT) AS booked,
       CASE WHEN coalesce(sum(max_nr_of_students), 0) > 0
            THEN CAST(sum(booked) AS DOUBLE) / sum(max_nr_of_students) END AS fill_rate
FROM r GROUP BY genre, month ORDER BY genre, month
