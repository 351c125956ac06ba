-- Monthly session counts per course type, sessions started before 2025-06-01 00:00.
SELECT CAST(year(s.start_time) AS INTEGER) AS year, strftime(s.start_time, '%b') AS month,
       count(*) AS total,
       count(*) FILTER (WHERE d.name = 'individual') AS individual,
       count(*) FILTER (WHERE d.name = 'group') AS "group",
       count(*) FILTER (WHERE d.name = 'ensemble') AS ensemble
FROM lesson_session s
JOIN dimension_entry d ON d.kind = 'course_type' AND d.id = s.course_type_id
WHERE s.start_time < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY 1, 2
ORDER BY 1, min(month(s.start_time))
