-- Sessions of 2024 per month number with the product counts of their subtype rows.
WITH d AS (
  SELECT session_id,
         count(*) FILTER (WHERE kind = 'individual') AS i,
         count(*) FILTER (WHERE kind = 'group') AS g,
         count(*) FILTER (WHERE kind = 'ensemble') AS e
  FROM lesson_detail GROUP BY session_id),
s AS (
  SELECT month(ls.start_time) AS month, coalesce(d.i, 0) AS i, coalesce(d.g, 0) AS g, coalesce(d.e, 0) AS e
  FROM lesson_session ls LEFT JOIN d ON d.session_id = ls.id
  WHERE ls.start_time >= TIMESTAMP '2024-01-01 00:00:00' AND ls.start_time < TIMESTAMP '2025-01-01 00:00:00')
SELECT CAST(month AS INTEGER) AS month,
       CAST(sum(greatest(i, 1) * greatest(g, 1) * greatest(e, 1)) AS BIGINT) AS total,
       CAST(sum(i * greatest(g, 1) * greatest(e, 1)) AS BIGINT) AS individual_lessons,
       CAST(sum(greatest(i, 1) * g * greatest(e, 1)) AS BIGINT) AS group_lessons,
       CAST(sum(greatest(i, 1) * greatest(g, 1) * e) AS BIGINT) AS ensembles
FROM s GROUP BY month ORDER BY month
