-- Instructor of each instructor-skill command by exact first and last name.
WITH r AS (SELECT DISTINCT seq, first_name, last_name FROM request_log WHERE action = 'add_instructor_instruments'),
m AS (SELECT first_name, last_name, count(*) AS n, max(instructor_id) AS iid FROM person GROUP BY 1, 2)
SELECT r.seq, CASE WHEN m.n = 1 AND m.iid IS NOT NULL THEN m.iid END AS instructor_id,
       CASE WHEN m.n IS NULL THEN 'unknown' WHEN m.n >= 2 THEN 'ambiguous'
            WHEN m.iid IS NOT NULL THEN 'found' ELSE 'unknown' END AS status
FROM r LEFT JOIN m ON m.first_name = r.first_name AND m.last_name = r.last_name
