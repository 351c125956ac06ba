-- Contact-link commands decided in seq order with the first failing reason.
WITH r AS (SELECT DISTINCT seq, first_name, last_name, contact_first_name, contact_last_name, relation
           FROM request_log WHERE action = 'link_contact'),
m AS (SELECT first_name, last_name, count(*) AS n_all, count(student_id) AS n_role, max(student_id) AS sid
      FROM person GROUP BY 1, 2),
c AS (SELECT first_name, last_name, count(DISTINCT contact_person_id) AS n, max(contact_person_id) AS cid
      FROM contact_link GROUP BY 1, 2),
x AS (
  SELECT r.seq, r.relation,
         CASE WHEN coalesce(m.n_role, 0) >= 1 AND m.n_all = 1 THEN m.sid END AS student_id,
         CASE WHEN c.n = 1 THEN c.cid END AS contact_person_id,
         CASE WHEN coalesce(m.n_role, 0) = 0 THEN 'unknown_student' WHEN m.n_all >= 2 THEN 'ambiguous_student'
              WHEN c.n IS NULL THEN 'unknown_contact' WHEN c.n >= 2 THEN 'ambiguous_contact'
              WHEN r.relation IS NULL THEN 'missing' WHEN length(r.relation) > 100 THEN 'too_long' END AS pre
  FROM r
  LEFT JOIN m ON m.first_name = r.first_name AND m.last_name = r.last_name
  LEFT JOIN c ON c.first_name = r.contact_first_name AND c.last_name = r.contact_last_name),
win AS (
  SELECT min(seq) AS seq FROM x
  WHERE pre IS NULL AND NOT EXISTS (SELECT 1 FROM contact_link l
                                    WHERE l.student_id = x.student_id AND l.contact_person_id = x.contact_person_id)
  GROUP BY student_id, contact_person_id),
y AS (SELECT x.*, coalesce(pre, CASE WHEN win.seq IS NULL THEN 'duplicate' END) AS reason FROM x LEFT JOIN win USING (seq))
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, student_id,
       contact_person_id, relation
FROM y
