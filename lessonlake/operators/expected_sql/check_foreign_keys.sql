-- References to no row of the target table or dimension kind.
SELECT 'sibling' AS "table", 'sibling_1->person.student_id' AS rule, CAST(sibling_1 AS VARCHAR) AS key, count(*) AS occurrences
FROM sibling WHERE sibling_1 IS NOT NULL AND sibling_1 NOT IN (SELECT v FROM (SELECT student_id AS v FROM person) WHERE v IS NOT NULL) GROUP BY sibling_1
UNION ALL
SELECT 'sibling' AS "table", 'sibling_2->person.student_id' AS rule, CAST(sibling_2 AS VARCHAR) AS key, count(*) AS occurrences
FROM sibling WHERE sibling_2 IS NOT NULL AND sibling_2 NOT IN (SELECT v FROM (SELECT student_id AS v FROM person) WHERE v IS NOT NULL) GROUP BY sibling_2
UNION ALL
SELECT 'contact_link' AS "table", 'student_id->person.student_id' AS rule, CAST(student_id AS VARCHAR) AS key, count(*) AS occurrences
FROM contact_link WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT v FROM (SELECT student_id AS v FROM person) WHERE v IS NOT NULL) GROUP BY student_id
UNION ALL
SELECT 'student_booking' AS "table", 'student_id->person.student_id' AS rule, CAST(student_id AS VARCHAR) AS key, count(*) AS occurrences
FROM student_booking WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT v FROM (SELECT student_id AS v FROM person) WHERE v IS NOT NULL) GROUP BY student_id
UNION ALL
SELECT 'rentals' AS "table", 'student_id->person.student_id' AS rule, CAST(student_id AS VARCHAR) AS key, count(*) AS occurrences
FROM rentals WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT v FROM (SELECT student_id AS v FROM person) WHERE v IS NOT NULL) GROUP BY student_id
UNION ALL
SELECT 'lesson_session' AS "table", 'instructor_id->person.instructor_id' AS rule, CAST(instructor_id AS VARCHAR) AS key, count(*) AS occurrences
FROM lesson_session WHERE instructor_id IS NOT NULL AND instructor_id NOT IN (SELECT v FROM (SELECT instructor_id AS v FROM person) WHERE v IS NOT NULL) GROUP BY instructor_id
UNION ALL
SELECT 'lesson_detail' AS "table", 'session_id->lesson_session.id' AS rule, CAST(session_id AS VARCHAR) AS key, count(*) AS occurrences
FROM lesson_detail WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT v FROM (SELECT id AS v FROM lesson_session) WHERE v IS NOT NULL) GROUP BY session_id
UNION ALL
SELECT 'student_booking' AS "table", 'session_id->lesson_session.id' AS rule, CAST(session_id AS VARCHAR) AS key, count(*) AS occurrences
FROM student_booking WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT v FROM (SELECT id AS v FROM lesson_session) WHERE v IS NOT NULL) GROUP BY session_id
UNION ALL
SELECT 'rentals' AS "table", 'rentable_instrument_id->rentable_instrument.id' AS rule, CAST(rentable_instrument_id AS VARCHAR) AS key, count(*) AS occurrences
FROM rentals WHERE rentable_instrument_id IS NOT NULL AND rentable_instrument_id NOT IN (SELECT v FROM (SELECT id AS v FROM rentable_instrument) WHERE v IS NOT NULL) GROUP BY rentable_instrument_id
UNION ALL
SELECT 'lesson_session' AS "table", 'course_type_id->course_type' AS rule, CAST(course_type_id AS VARCHAR) AS key, count(*) AS occurrences
FROM lesson_session WHERE course_type_id IS NOT NULL AND course_type_id NOT IN (SELECT v FROM (SELECT id AS v FROM dimension_entry WHERE kind = 'course_type') WHERE v IS NOT NULL) GROUP BY course_type_id
UNION ALL
SELECT 'price_list' AS "table", 'course_type_id->course_type' AS rule, CAST(course_type_id AS VARCHAR) AS key, count(*) AS occurrences
FROM price_list WHERE course_type_id IS NOT NULL AND course_type_id NOT IN (SELECT v FROM (SELECT id AS v FROM dimension_entry WHERE kind = 'course_type') WHERE v IS NOT NULL) GROUP BY course_type_id
UNION ALL
SELECT 'lesson_detail' AS "table", 'instrument_id->instrument' AS rule, CAST(instrument_id AS VARCHAR) AS key, count(*) AS occurrences
FROM lesson_detail WHERE instrument_id IS NOT NULL AND instrument_id NOT IN (SELECT v FROM (SELECT id AS v FROM dimension_entry WHERE kind = 'instrument') WHERE v IS NOT NULL) GROUP BY instrument_id
UNION ALL
SELECT 'rentable_instrument' AS "table", 'instrument_id->instrument' AS rule, CAST(instrument_id AS VARCHAR) AS key, count(*) AS occurrences
FROM rentable_instrument WHERE instrument_id IS NOT NULL AND instrument_id NOT IN (SELECT v FROM (SELECT id AS v FROM dimension_entry WHERE kind = 'instrument') WHERE v IS NOT NULL) GROUP BY instrument_id
UNION ALL
SELECT 'price_list' AS "table", 'instrument_id->instrument' AS rule, CAST(instrument_id AS VARCHAR) AS key, count(*) AS occurrences
FROM price_list WHERE instrument_id IS NOT NULL AND instrument_id NOT IN (SELECT v FROM (SELECT id AS v FROM dimension_entry WHERE kind = 'instrument') WHERE v IS NOT NULL) GROUP BY instrument_id
UNION ALL
SELECT 'lesson_detail' AS "table", 'skill_level_id->skill_level' AS rule, CAST(skill_level_id AS VARCHAR) AS key, count(*) AS occurrences
FROM lesson_detail WHERE skill_level_id IS NOT NULL AND skill_level_id NOT IN (SELECT v FROM (SELECT id AS v FROM dimension_entry WHERE kind = 'skill_level') WHERE v IS NOT NULL) GROUP BY skill_level_id
UNION ALL
SELECT 'price_list' AS "table", 'skill_level_id->skill_level' AS rule, CAST(skill_level_id AS VARCHAR) AS key, count(*) AS occurrences
FROM price_list WHERE skill_level_id IS NOT NULL AND skill_level_id NOT IN (SELECT v FROM (SELECT id AS v FROM dimension_entry WHERE kind = 'skill_level') WHERE v IS NOT NULL) GROUP BY skill_level_id
UNION ALL
SELECT 'lesson_detail' AS "table", 'genre_id->genre' AS rule, CAST(genre_id AS VARCHAR) AS key, count(*) AS occurrences
FROM lesson_detail WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT v FROM (SELECT id AS v FROM dimension_entry WHERE kind = 'genre') WHERE v IS NOT NULL) GROUP BY genre_id
UNION ALL
SELECT 'rentable_instrument' AS "table", 'brand_id->brand' AS rule, CAST(brand_id AS VARCHAR) AS key, count(*) AS occurrences
FROM rentable_instrument WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT v FROM (SELECT id AS v FROM dimension_entry WHERE kind = 'brand') WHERE v IS NOT NULL) GROUP BY brand_id
UNION ALL
SELECT 'person' AS "table", 'instrument_ids->instrument' AS rule, CAST(v AS VARCHAR) AS key, count(*) AS occurrences
FROM (SELECT unnest(instrument_ids) AS v FROM person) WHERE v IS NOT NULL
  AND v NOT IN (SELECT id FROM dimension_entry WHERE kind = 'instrument') GROUP BY v
