-- Student of every command carrying an identity number, trailing blanks ignored.
WITH r AS (SELECT DISTINCT seq, pin FROM request_log WHERE pin IS NOT NULL),
m AS (SELECT rtrim(personal_identity_number) AS pin, count(*) AS n, max(student_id) AS sid FROM person GROUP BY 1)
SELECT r.seq, CASE WHEN m.n = 1 AND m.sid IS NOT NULL THEN m.sid END AS student_id,
       CASE WHEN m.n IS NULL THEN 'unknown' WHEN m.n >= 2 THEN 'ambiguous'
            WHEN m.sid IS NOT NULL THEN 'found' ELSE 'unknown' END AS status
FROM r LEFT JOIN m ON m.pin = rtrim(r.pin)
