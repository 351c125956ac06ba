-- A group session (the smallest id) with the requested instrument, skill and exact start per booking command.
WITH r AS (
  SELECT DISTINCT seq, instrument, skill,
         CASE WHEN regexp_matches(trim(start_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
              THEN try_strptime(replace(trim(start_time), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts
  FROM request_log WHERE action = 'book_group_lesson'),
q AS (
  SELECT d.instrument_id, d.skill_level_id, s.start_time, min(s.id) AS session_id
  FROM lesson_session s
  JOIN dimension_entry ct ON ct.kind = 'course_type' AND ct.name = 'group' AND ct.id = s.course_type_id
  JOIN lesson_detail d ON d.session_id = s.id AND d.kind = 'group'
  GROUP BY 1, 2, 3)
SELECT r.seq, i.id AS instrument_id, k.id AS skill_level_id, CAST(r.ts AS TIMESTAMP) AS start_time, q.session_id
FROM r
LEFT JOIN dimension_entry i ON i.kind = 'instrument' AND i.name = r.instrument
LEFT JOIN dimension_entry k ON k.kind = 'skill_level' AND k.name = r.skill
LEFT JOIN q ON q.instrument_id = i.id AND q.skill_level_id = k.id AND q.start_time = r.ts
