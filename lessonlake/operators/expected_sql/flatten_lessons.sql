-- Sessions with their detail rows and dimension names.
SELECT s.id AS session_id, d.id AS detail_id, ct.name AS course_type, d.kind, s.instructor_id, s.start_time,
       s.end_time, i.name AS instrument, k.name AS skill, g.name AS genre, d.min_nr_of_students,
       d.max_nr_of_students
FROM lesson_session s
LEFT JOIN lesson_detail d ON d.session_id = s.id
LEFT JOIN dimension_entry ct ON ct.kind = 'course_type' AND ct.id = s.course_type_id
LEFT JOIN dimension_entry i ON i.kind = 'instrument' AND i.id = d.instrument_id
LEFT JOIN dimension_entry k ON k.kind = 'skill_level' AND k.id = d.skill_level_id
LEFT JOIN dimension_entry g ON g.kind = 'genre' AND g.id = d.genre_id
