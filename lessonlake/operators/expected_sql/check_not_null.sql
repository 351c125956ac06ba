-- Missing required values per table, column and row key.
SELECT 'person' AS "table", 'personal_identity_number' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM person WHERE personal_identity_number IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'person' AS "table", 'first_name' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM person WHERE first_name IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'person' AS "table", 'last_name' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM person WHERE last_name IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'person' AS "table", 'street' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM person WHERE street IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'person' AS "table", 'zip' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM person WHERE zip IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'person' AS "table", 'city' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM person WHERE city IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'person' AS "table", 'phone' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM person WHERE phone IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'person' AS "table", 'email' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM person WHERE email IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'contact_link' AS "table", 'first_name' AS rule, coalesce(CAST(contact_person_id AS VARCHAR), '') || '|' || coalesce(CAST(student_id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM contact_link WHERE first_name IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'contact_link' AS "table", 'last_name' AS rule, coalesce(CAST(contact_person_id AS VARCHAR), '') || '|' || coalesce(CAST(student_id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM contact_link WHERE last_name IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'contact_link' AS "table", 'phone' AS rule, coalesce(CAST(contact_person_id AS VARCHAR), '') || '|' || coalesce(CAST(student_id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM contact_link WHERE phone IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'contact_link' AS "table", 'email' AS rule, coalesce(CAST(contact_person_id AS VARCHAR), '') || '|' || coalesce(CAST(student_id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM contact_link WHERE email IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'contact_link' AS "table", 'relation' AS rule, coalesce(CAST(contact_person_id AS VARCHAR), '') || '|' || coalesce(CAST(student_id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM contact_link WHERE relation IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'lesson_session' AS "table", 'course_type_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM lesson_session WHERE course_type_id IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'lesson_session' AS "table", 'instructor_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM lesson_session WHERE instructor_id IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'lesson_session' AS "table", 'start_time' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM lesson_session WHERE start_time IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'lesson_session' AS "table", 'end_time' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM lesson_session WHERE end_time IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'lesson_detail' AS "table", 'instrument_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM lesson_detail WHERE instrument_id IS NULL AND coalesce(kind IN ('individual','group'), FALSE) GROUP BY 3
UNION ALL
SELECT 'lesson_detail' AS "table", 'skill_level_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM lesson_detail WHERE skill_level_id IS NULL AND coalesce(kind IN ('individual','group'), FALSE) GROUP BY 3
UNION ALL
SELECT 'lesson_detail' AS "table", 'min_nr_of_students' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM lesson_detail WHERE min_nr_of_students IS NULL AND coalesce(kind IN ('group','ensemble'), FALSE) GROUP BY 3
UNION ALL
SELECT 'lesson_detail' AS "table", 'max_nr_of_students' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM lesson_detail WHERE max_nr_of_students IS NULL AND coalesce(kind IN ('group','ensemble'), FALSE) GROUP BY 3
UNION ALL
SELECT 'lesson_detail' AS "table", 'genre_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM lesson_detail WHERE genre_id IS NULL AND coalesce(kind = 'ensemble', FALSE) GROUP BY 3
UNION ALL
SELECT 'student_booking' AS "table", 'student_id' AS rule, coalesce(CAST(student_id AS VARCHAR), '') || '|' || coalesce(CAST(session_id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM student_booking WHERE student_id IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'student_booking' AS "table", 'session_id' AS rule, coalesce(CAST(student_id AS VARCHAR), '') || '|' || coalesce(CAST(session_id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM student_booking WHERE session_id IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'rentable_instrument' AS "table", 'instrument_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM rentable_instrument WHERE instrument_id IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'rentable_instrument' AS "table", 'brand_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM rentable_instrument WHERE brand_id IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'rentals' AS "table", 'student_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM rentals WHERE student_id IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'rentals' AS "table", 'rentable_instrument_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM rentals WHERE rentable_instrument_id IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'rentals' AS "table", 'time_of_rent' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM rentals WHERE time_of_rent IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'rentals' AS "table", 'lease_end_time' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM rentals WHERE lease_end_time IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'price_list' AS "table", 'price' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM price_list WHERE price IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'price_list' AS "table", 'valid_start_time' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM price_list WHERE valid_start_time IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'price_list' AS "table", 'transaction_start_time' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM price_list WHERE transaction_start_time IS NULL AND coalesce(TRUE, FALSE) GROUP BY 3
UNION ALL
SELECT 'price_list' AS "table", 'course_type_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM price_list WHERE course_type_id IS NULL AND coalesce(list_kind = 'lesson', FALSE) GROUP BY 3
UNION ALL
SELECT 'price_list' AS "table", 'instrument_id' AS rule, coalesce(CAST(id AS VARCHAR), '') AS key, count(*) AS occurrences
FROM price_list WHERE instrument_id IS NULL AND coalesce(list_kind = 'rental', FALSE) GROUP BY 3
