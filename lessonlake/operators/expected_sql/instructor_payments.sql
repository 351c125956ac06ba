-- Pay per instructor for May 2025 at 450.00, 600.00 and 750.00 per individual, group and ensemble session.
SELECT s.instructor_id, count(*) AS sessions,
       CAST(sum(CASE ct.name WHEN 'individual' THEN 450.00 WHEN 'group' THEN 600.00 WHEN 'ensemble' THEN 750.00
                ELSE 0 END) AS DECIMAL(14, 2)) AS amount
FROM lesson_session s
LEFT JOIN dimension_entry ct ON ct.kind = 'course_type' AND ct.id = s.course_type_id
WHERE s.instructor_id IS NOT NULL
  AND s.start_time >= TIMESTAMP '2025-05-01 00:00:00' AND s.start_time < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY s.instructor_id
