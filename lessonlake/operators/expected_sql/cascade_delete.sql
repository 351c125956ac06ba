-- Rows removed when every person is requested for deletion: the unblocked persons and what cascades from them.
WITH blocked AS (
  SELECT p.id FROM person p
  WHERE EXISTS (SELECT 1 FROM student_booking b WHERE b.student_id = p.student_id)
     OR EXISTS (SELECT 1 FROM rentals r WHERE r.student_id = p.student_id)
     OR EXISTS (SELECT 1 FROM lesson_session s WHERE s.instructor_id = p.instructor_id)),
gone AS (SELECT * FROM person WHERE id NOT IN (SELECT id FROM blocked)),
sids AS (SELECT DISTINCT student_id FROM gone WHERE student_id IS NOT NULL)
SELECT 'person' AS "table", 'cascade' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS occurrences
FROM gone GROUP BY id
UNION ALL
SELECT 'sibling', 'cascade', CAST(sibling_1 AS VARCHAR) || '|' || CAST(sibling_2 AS VARCHAR), count(*)
FROM sibling WHERE sibling_1 IN (SELECT student_id FROM sids) OR sibling_2 IN (SELECT student_id FROM sids)
GROUP BY sibling_1, sibling_2
UNION ALL
SELECT 'contact_link', 'cascade', CAST(contact_person_id AS VARCHAR) || '|' || CAST(student_id AS VARCHAR), count(*)
FROM contact_link WHERE student_id IN (SELECT student_id FROM sids) GROUP BY contact_person_id, student_id
