-- Histogram over ids in the sibling table plus the zero row of students in no sibling row.
WITH a AS (
  SELECT id, count(*) AS n FROM (SELECT sibling_1 AS id FROM sibling UNION ALL SELECT sibling_2 FROM sibling)
  WHERE id IS NOT NULL GROUP BY id),
st AS (SELECT DISTINCT student_id FROM person WHERE student_id IS NOT NULL)
SELECT * FROM (
  SELECT CAST(n AS BIGINT) AS nr_siblings, count(*) AS students FROM a GROUP BY n
  UNION ALL
  SELECT CAST(0 AS BIGINT), count(*) FROM st WHERE student_id NOT IN (SELECT id FROM a))
ORDER BY nr_siblings
