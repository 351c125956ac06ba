-- An ensemble session (the smallest id) with the requested genre and exact start per booking command.
WITH r AS (
  SELECT DISTINCT seq, genre,
         CASE WHEN regexp_matches(trim(start_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
              THEN try_strptime(replace(trim(start_time), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts
  FROM request_log WHERE action = 'book_ensemble'),
q AS (
  SELECT d.genre_id, s.start_time, min(s.id) AS session_id
  FROM lesson_session s
  JOIN dimension_entry ct ON ct.kind = 'course_type' AND ct.name = 'ensemble' AND ct.id = s.course_type_id
  JOIN lesson_detail d ON d.session_id = s.id AND d.kind = 'ensemble'
  GROUP BY 1, 2)
SELECT r.seq, g.id AS genre_id, CAST(r.ts AS TIMESTAMP) AS start_time, q.session_id
FROM r
LEFT JOIN dimension_entry g ON g.kind = 'genre' AND g.name = r.genre
LEFT JOIN q ON q.genre_id = g.id AND q.start_time = r.ts
