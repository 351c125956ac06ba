-- Invoices of May 2025: lesson prices less a 0.1000 sibling discount, plus rental charges of the month.
WITH s AS (SELECT * FROM lesson_session
           WHERE start_time >= TIMESTAMP '2025-05-01 00:00:00' AND start_time < TIMESTAMP '2025-06-01 00:00:00'),
l AS (SELECT s.id AS session_id, d.id AS detail_id, s.course_type_id, d.instrument_id, d.skill_level_id, s.start_time
      FROM s LEFT JOIN lesson_detail d ON d.session_id = s.id),
c AS (
  SELECT l.session_id, l.detail_id, p.price,
         row_number() OVER (PARTITION BY l.session_id, l.detail_id
                            ORDER BY (p.instrument_id IS NOT NULL) DESC, (p.skill_level_id IS NOT NULL) DESC,
                                     p.valid_start_time DESC, p.transaction_start_time DESC, p.id DESC) AS rn
  FROM l JOIN price_list p
    ON p.list_kind = 'lesson' AND p.course_type_id = l.course_type_id
   AND (p.instrument_id IS NULL OR p.instrument_id = l.instrument_id)
   AND (p.skill_level_id IS NULL OR p.skill_level_id = l.skill_level_id)
   AND CAST(p.valid_start_time AS TIMESTAMP) <= l.start_time
   AND (p.valid_end_time IS NULL OR l.start_time <= CAST(p.valid_end_time AS TIMESTAMP))
   AND p.transaction_end_time IS NULL),
pl AS (SELECT l.session_id, l.detail_id, coalesce(c.price, 0) AS price
       FROM l LEFT JOIN c ON c.session_id = l.session_id AND c.detail_id IS NOT DISTINCT FROM l.detail_id AND c.rn = 1),
ps AS (SELECT session_id, arg_min(price, coalesce(detail_id, -4611686018427387904)) AS price FROM pl GROUP BY 1),
les AS (SELECT b.student_id, count(*) AS lessons, sum(ps.price) AS amt
        FROM (SELECT DISTINCT student_id, session_id FROM student_booking) b JOIN ps USING (session_id) GROUP BY 1),
r AS (
  SELECT id, student_id, rentable_instrument_id, time_of_rent,
         CASE WHEN return_time IS NULL OR return_time > TIMESTAMP '2025-06-01 00:00:00'
              THEN TIMESTAMP '2025-06-01 00:00:00' ELSE return_time END AS e
  FROM rentals WHERE time_of_rent < TIMESTAMP '2025-06-01 00:00:00'
    AND (return_time IS NULL OR return_time >= TIMESTAMP '2025-05-01 00:00:00')),
m AS (
  SELECT r.*, CAST(unnest(generate_series(date_trunc('month', time_of_rent), date_trunc('month', e),
                                          INTERVAL 1 MONTH)) AS DATE) AS month
  FROM r WHERE e >= time_of_rent),
d AS (SELECT m.*, greatest(m.month, CAST(m.time_of_rent AS DATE)) AS day, i.instrument_id
      FROM m LEFT JOIN rentable_instrument i ON i.id = m.rentable_instrument_id WHERE m.month = DATE '2025-05-01'),
p AS (
  SELECT d.id, pl.price,
         row_number() OVER (PARTITION BY d.id
                            ORDER BY pl.valid_start_time DESC, pl.transaction_start_time DESC, pl.id DESC) AS rn
  FROM d JOIN price_list pl
    ON pl.list_kind = 'rental' AND pl.instrument_id = d.instrument_id AND pl.transaction_end_time IS NULL
   AND pl.valid_start_time <= d.day AND (pl.valid_end_time IS NULL OR d.day <= pl.valid_end_time)),
rent AS (SELECT d.student_id, coalesce(sum(p.price), 0) AS amt FROM d LEFT JOIN p ON p.id = d.id AND p.rn = 1
         GROUP BY d.student_id),
e AS (SELECT sibling_1 AS a, sibling_2 AS b FROM sibling WHERE sibling_1 <> sibling_2
      UNION SELECT sibling_2, sibling_1 FROM sibling WHERE sibling_1 <> sibling_2),
q AS (SELECT st.student_id FROM (SELECT DISTINCT student_id FROM person WHERE student_id IS NOT NULL) st
      LEFT JOIN (SELECT a AS student_id, count(*) AS n FROM e GROUP BY a) c USING (student_id),
      (SELECT max(config_value) FILTER (WHERE config_key = 'min_siblings_for_discount') AS need
       FROM system_configuration) nd
      WHERE nd.need IS NOT NULL AND coalesce(c.n, 0) >= nd.need),
inv AS (
  SELECT coalesce(les.student_id, rent.student_id) AS student_id, coalesce(les.lessons, 0) AS lessons,
         CAST(coalesce(les.amt, 0) AS DECIMAL(14, 2)) AS lesson_amount,
         CAST(coalesce(rent.amt, 0) AS DECIMAL(14, 2)) AS rental_amount
  FROM les FULL JOIN rent ON rent.student_id = les.student_id),
f AS (SELECT inv.*, CASE WHEN q.student_id IS NOT NULL THEN CAST(round(lesson_amount * 0.1, 2) AS DECIMAL(14, 2))
                         ELSE CAST(0 AS DECIMAL(14, 2)) END AS discount
      FROM inv LEFT JOIN q USING (student_id))
SELECT student_id, CAST(lessons AS BIGINT) AS lessons, lesson_amount, discount, rental_amount,
       CAST(lesson_amount - discount + rental_amount AS DECIMAL(14, 2)) AS total
FROM f
