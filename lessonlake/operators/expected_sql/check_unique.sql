-- Key values held by two or more rows, per declared key.
SELECT 'dimension_entry' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS occurrences
FROM dimension_entry WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'dimension_entry' AS "table", 'kind,name' AS rule, CAST(kind AS VARCHAR) || '|' || CAST(name AS VARCHAR) AS key, count(*) AS occurrences
FROM dimension_entry WHERE kind IS NOT NULL AND name IS NOT NULL GROUP BY kind, name HAVING count(*) > 1
UNION ALL
SELECT 'system_configuration' AS "table", 'config_key' AS rule, CAST(config_key AS VARCHAR) AS key, count(*) AS occurrences
FROM system_configuration WHERE config_key IS NOT NULL GROUP BY config_key HAVING count(*) > 1
UNION ALL
SELECT 'price_list' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS occurrences
FROM price_list WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'person' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS occurrences
FROM person WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'person' AS "table", 'personal_identity_number' AS rule, CAST(rtrim(personal_identity_number) AS VARCHAR) AS key, count(*) AS occurrences
FROM person WHERE personal_identity_number IS NOT NULL GROUP BY rtrim(personal_identity_number) HAVING count(*) > 1
UNION ALL
SELECT 'person' AS "table", 'student_id' AS rule, CAST(student_id AS VARCHAR) AS key, count(*) AS occurrences
FROM person WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1
UNION ALL
SELECT 'person' AS "table", 'instructor_id' AS rule, CAST(instructor_id AS VARCHAR) AS key, count(*) AS occurrences
FROM person WHERE instructor_id IS NOT NULL GROUP BY instructor_id HAVING count(*) > 1
UNION ALL
SELECT 'contact_link' AS "table", 'contact_person_id,student_id' AS rule, CAST(contact_person_id AS VARCHAR) || '|' || CAST(student_id AS VARCHAR) AS key, count(*) AS occurrences
FROM contact_link WHERE contact_person_id IS NOT NULL AND student_id IS NOT NULL GROUP BY contact_person_id, student_id HAVING count(*) > 1
UNION ALL
SELECT 'sibling' AS "table", 'sibling_1,sibling_2' AS rule, CAST(sibling_1 AS VARCHAR) || '|' || CAST(sibling_2 AS VARCHAR) AS key, count(*) AS occurrences
FROM sibling WHERE sibling_1 IS NOT NULL AND sibling_2 IS NOT NULL GROUP BY sibling_1, sibling_2 HAVING count(*) > 1
UNION ALL
SELECT 'lesson_session' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS occurrences
FROM lesson_session WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'lesson_detail' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS occurrences
FROM lesson_detail WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'student_booking' AS "table", 'student_id,session_id' AS rule, CAST(student_id AS VARCHAR) || '|' || CAST(session_id AS VARCHAR) AS key, count(*) AS occurrences
FROM student_booking WHERE student_id IS NOT NULL AND session_id IS NOT NULL GROUP BY student_id, session_id HAVING count(*) > 1
UNION ALL
SELECT 'rentable_instrument' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS occurrences
FROM rentable_instrument WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'rentals' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS occurrences
FROM rentals WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
