-- The 2024 monthly report as served by the SQL surface, sessions before 2025-06-01 00:00.
SELECT strftime(s.start_time, '%b') AS month,
       count(*) AS total,
       count(*) FILTER (WHERE d.name = 'individual') AS individual,
       count(*) FILTER (WHERE d.name = 'group') AS "group",
       count(*) FILTER (WHERE d.name = 'ensemble') AS ensemble
FROM lesson_session s
JOIN dimension_entry d ON d.kind = 'course_type' AND d.id = s.course_type_id
WHERE s.start_time >= TIMESTAMP '2024-01-01 00:00:00' AND s.start_time < TIMESTAMP '2025-01-01 00:00:00'
  AND s.start_time < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY 1
ORDER BY min(month(s.start_time))
