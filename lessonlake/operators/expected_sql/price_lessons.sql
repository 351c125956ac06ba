-- Every lesson priced with the most specific current lesson price valid at its start; 0.00 when none.
WITH l AS (
  SELECT s.id AS session_id, d.id AS detail_id, s.course_type_id, d.instrument_id, d.skill_level_id, s.start_time
  FROM lesson_session s LEFT JOIN lesson_detail d ON d.session_id = s.id),
c AS (
  SELECT l.session_id, l.detail_id, p.id, p.price,
         row_number() OVER (PARTITION BY l.session_id, l.detail_id
                            ORDER BY (p.instrument_id IS NOT NULL) DESC, (p.skill_level_id IS NOT NULL) DESC,
                                     p.valid_start_time DESC, p.transaction_start_time DESC, p.id DESC) AS rn
  FROM l JOIN price_list p
    ON p.list_kind = 'lesson' AND p.course_type_id = l.course_type_id
   AND (p.instrument_id IS NULL OR p.instrument_id = l.instrument_id)
   AND (p.skill_level_id IS NULL OR p.skill_level_id = l.skill_level_id)
   AND CAST(p.valid_start_time AS TIMESTAMP) <= l.start_time
   AND (p.valid_end_time IS NULL OR l.start_time <= CAST(p.valid_end_time AS TIMESTAMP))
   AND p.transaction_end_time IS NULL)
SELECT l.session_id, l.detail_id, l.course_type_id, l.instrument_id, l.skill_level_id, l.start_time,
       CAST(coalesce(c.price, 0) AS DECIMAL(12, 2)) AS price, c.id AS price_id
FROM l LEFT JOIN c ON c.session_id = l.session_id AND c.detail_id IS NOT DISTINCT FROM l.detail_id AND c.rn = 1
