-- The 2024 monthly report as INT counts, sessions before 2025-06-01 00:00.
SELECT strftime(s.start_time, '%b') AS month,
       CAST(count(*) AS INTEGER) AS total,
       CAST(count(*) FILTER (WHERE d.name = 'individual') AS INTEGER) AS individual,
       CAST(count(*) FILTER (WHERE d.name = 'group') AS INTEGER) AS "group",
       CAST(count(*) FILTER (WHERE d.name = 'ensemble') AS INTEGER) AS ensemble
FROM lesson_session s
JOIN dimension_entry d ON d.kind = 'course_type' AND d.id = s.course_type_id
WHERE s.start_time >= TIMESTAMP '2024-01-01 00:00:00' AND s.start_time < TIMESTAMP '2025-01-01 00:00:00'
  AND s.start_time < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY 1
ORDER BY min(month(s.start_time))
