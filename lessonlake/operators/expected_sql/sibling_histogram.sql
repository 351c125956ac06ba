-- Students per number of sibling rows naming them (zero included when it occurs).
WITH a AS (
  SELECT id, count(*) AS n FROM (SELECT sibling_1 AS id FROM sibling UNION ALL SELECT sibling_2 FROM sibling)
  WHERE id IS NOT NULL GROUP BY id),
st AS (SELECT DISTINCT student_id FROM person WHERE student_id IS NOT NULL)
SELECT CAST(coalesce(a.n, 0) AS BIGINT) AS nr_siblings, count(*) AS students
FROM st LEFT JOIN a ON a.id = st.student_id
GROUP BY 1 ORDER BY 1
