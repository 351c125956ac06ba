-- Ensemble booking commands decided in seq order: unknown student, unknown session, duplicate, accepted.
WITH r AS (
  SELECT DISTINCT seq, pin, genre,
         CASE WHEN regexp_matches(trim(start_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
              THEN try_strptime(replace(trim(start_time), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts
  FROM request_log WHERE action = 'book_ensemble'),
st AS (SELECT rtrim(personal_identity_number) AS pin, count(*) AS n, max(student_id) AS sid
       FROM person WHERE student_id IS NOT NULL GROUP BY 1),
q AS (
  SELECT d.genre_id, s.start_time, min(s.id) AS session_id
  FROM lesson_session s
  JOIN dimension_entry ct ON ct.kind = 'course_type' AND ct.name = 'ensemble' AND ct.id = s.course_type_id
  JOIN lesson_detail d ON d.session_id = s.id AND d.kind = 'ensemble'
  GROUP BY 1, 2),
x AS (
  SELECT r.seq, CASE WHEN st.n = 1 THEN st.sid END AS student_id, q.session_id
  FROM r
  LEFT JOIN st ON st.pin = rtrim(r.pin)
  LEFT JOIN dimension_entry g ON g.kind = 'genre' AND g.name = r.genre
  LEFT JOIN q ON q.genre_id = g.id AND q.start_time = r.ts),
win AS (
  SELECT min(seq) AS seq FROM x
  WHERE student_id IS NOT NULL AND session_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM student_booking b WHERE b.student_id = x.student_id AND b.session_id = x.session_id)
  GROUP BY student_id, session_id),
y AS (
  SELECT x.*, CASE WHEN x.student_id IS NULL THEN 'unknown_student' WHEN x.session_id IS NULL THEN 'unknown_session'
                   WHEN win.seq IS NULL THEN 'duplicate' END AS reason
  FROM x LEFT JOIN win USING (seq))
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, student_id, session_id
FROM y
