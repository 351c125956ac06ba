-- The stored monthly summary: id = year*100 + month, INT counts, sessions before 2025-06-01 00:00.
SELECT CAST(year(s.start_time) * 100 + month(s.start_time) AS INTEGER) AS id,
       CAST(year(s.start_time) AS INTEGER) AS year, strftime(s.start_time, '%b') AS month,
       CAST(count(*) AS INTEGER) AS total,
       CAST(count(*) FILTER (WHERE d.name = 'individual') AS INTEGER) AS individual,
       CAST(count(*) FILTER (WHERE d.name = 'group') AS INTEGER) AS "group",
       CAST(count(*) FILTER (WHERE d.name = 'ensemble') AS INTEGER) AS ensemble
FROM lesson_session s
JOIN dimension_entry d ON d.kind = 'course_type' AND d.id = s.course_type_id
WHERE s.start_time < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY year(s.start_time), month(s.start_time), strftime(s.start_time, '%b')
