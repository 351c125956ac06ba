-- Prices valid on 2024-06-01 as recorded at 2024-03-01 00:00, one per price key.
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY list_kind, course_type_id, instrument_id, skill_level_id
                               ORDER BY valid_start_time DESC, transaction_start_time DESC, id DESC) AS rn
  FROM price_list
  WHERE valid_start_time <= DATE '2024-06-01' AND (valid_end_time IS NULL OR valid_end_time >= DATE '2024-06-01')
    AND transaction_start_time <= TIMESTAMP '2024-03-01 00:00:00'
    AND (transaction_end_time IS NULL OR TIMESTAMP '2024-03-01 00:00:00' < transaction_end_time))
SELECT list_kind, course_type_id, instrument_id, skill_level_id, id AS price_id, price, valid_start_time,
       valid_end_time
FROM p WHERE rn = 1
