-- Free stretches per instructor and day: each begins at midnight or where a session ends, if none runs on.
WITH s AS (SELECT instructor_id, least(start_time, end_time) AS s, greatest(start_time, end_time) AS e
           FROM lesson_session),
d AS (SELECT i.instructor_id, CAST(r.day AS TIMESTAMP) AS day
      FROM (SELECT DISTINCT instructor_id FROM person WHERE instructor_id IS NOT NULL) i,
           (SELECT unnest(generate_series(date_trunc('day', min(s)), date_trunc('day', max(e)), INTERVAL 1 DAY)) AS day
            FROM s) r),
c AS (SELECT d.instructor_id, d.day, greatest(s.s, d.day) AS s, least(s.e, d.day + INTERVAL 1 DAY) AS e
      FROM d JOIN s ON s.instructor_id = d.instructor_id AND s.s < d.day + INTERVAL 1 DAY AND s.e >= d.day),
b AS (SELECT instructor_id, day, day AS f FROM d
      UNION SELECT instructor_id, day, e FROM c WHERE e < day + INTERVAL 1 DAY),
free AS (SELECT b.* FROM b WHERE NOT EXISTS (
           SELECT 1 FROM c WHERE c.instructor_id = b.instructor_id AND c.day = b.day AND c.s <= b.f AND c.e > b.f))
SELECT free.instructor_id, CAST(free.day AS DATE) AS day, free.f AS free_from,
       coalesce(min(c.s), free.day + INTERVAL 1 DAY) AS free_to
FROM free LEFT JOIN c ON c.instructor_id = free.instructor_id AND c.day = free.day AND c.s > free.f
GROUP BY free.instructor_id, free.day, free.f
