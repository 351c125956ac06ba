-- Every distinct command, valid or invalid with the first failing reason.
WITH r AS (SELECT DISTINCT ON (seq) * FROM request_log),
el AS (SELECT seq, bool_or(x IS NULL OR x NOT IN (SELECT name FROM dimension_entry WHERE kind = 'instrument')) AS bad
       FROM (SELECT seq, unnest(instruments) AS x FROM r) GROUP BY seq),
t AS (
  SELECT r.*, coalesce(el.bad, FALSE) AS bad_element,
         CASE WHEN regexp_matches(trim(start_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
              THEN try_strptime(replace(trim(start_time), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS st,
         CASE WHEN regexp_matches(trim(end_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
              THEN try_strptime(replace(trim(end_time), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS et
  FROM r LEFT JOIN el USING (seq)),
v AS (
  SELECT seq, action,
    CASE
      WHEN (action = 'rent_instrument' AND (pin IS NULL OR instrument IS NULL OR brand IS NULL))
        OR (action = 'return_instrument' AND rental_id IS NULL)
        OR (action = 'book_individual_lesson' AND (pin IS NULL OR instrument IS NULL OR skill IS NULL
            OR start_time IS NULL OR end_time IS NULL))
        OR (action = 'book_group_lesson' AND (pin IS NULL OR instrument IS NULL OR skill IS NULL OR start_time IS NULL))
        OR (action = 'book_ensemble' AND (pin IS NULL OR genre IS NULL OR start_time IS NULL))
        OR (action IN ('add_student', 'add_instructor') AND (pin IS NULL OR first_name IS NULL OR last_name IS NULL
            OR street IS NULL OR zip IS NULL OR city IS NULL OR phone IS NULL OR email IS NULL))
        OR (action = 'add_instructor_instruments' AND (first_name IS NULL OR last_name IS NULL OR instruments IS NULL))
        OR (action = 'link_contact' AND (first_name IS NULL OR last_name IS NULL OR contact_first_name IS NULL
            OR contact_last_name IS NULL OR relation IS NULL))
        OR (action = 'add_group_lesson' AND (instrument IS NULL OR skill IS NULL OR start_time IS NULL
            OR end_time IS NULL OR min_students IS NULL OR max_students IS NULL))
        OR (action = 'add_ensemble' AND (genre IS NULL OR start_time IS NULL OR end_time IS NULL
            OR min_students IS NULL OR max_students IS NULL))
        OR (action = 'add_rentable_instrument' AND (instrument IS NULL OR brand IS NULL OR quantity IS NULL))
        OR (action = 'add_lesson_price' AND (course_type IS NULL OR price IS NULL))
        OR (action = 'add_rental_price' AND (instrument IS NULL OR price IS NULL)) THEN 'missing'
      WHEN (start_time IS NOT NULL AND st IS NULL) OR (end_time IS NOT NULL AND et IS NULL) THEN 'bad_time'
      WHEN price IS NOT NULL AND NOT (regexp_matches(price, '^[0-9]+(\.[0-9]{1,2})?$')
                                      AND TRY_CAST(price AS DECIMAL(12, 2)) IS NOT NULL) THEN 'bad_price'
      WHEN (instrument IS NOT NULL AND instrument NOT IN (SELECT name FROM dimension_entry WHERE kind = 'instrument'))
        OR (skill IS NOT NULL AND skill NOT IN (SELECT name FROM dimension_entry WHERE kind = 'skill_level'))
        OR (genre IS NOT NULL AND genre NOT IN (SELECT name FROM dimension_entry WHERE kind = 'genre'))
        OR (brand IS NOT NULL AND brand NOT IN (SELECT name FROM dimension_entry WHERE kind = 'brand'))
        OR (course_type IS NOT NULL AND course_type NOT IN (SELECT name FROM dimension_entry WHERE kind = 'course_type'))
        OR bad_element THEN 'unknown_name'
    END AS reason
  FROM t)
SELECT seq, action, CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS status, reason FROM v
