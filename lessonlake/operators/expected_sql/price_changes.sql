-- Each current price version with the previous version's price of its key.
SELECT id AS price_id, list_kind, course_type_id, instrument_id, skill_level_id, valid_start_time, price,
       lag(price) OVER w AS previous_price,
       CAST(price - lag(price) OVER w AS DECIMAL(13, 2)) AS change
FROM price_list WHERE transaction_end_time IS NULL
WINDOW w AS (PARTITION BY list_kind, course_type_id, instrument_id, skill_level_id
             ORDER BY valid_start_time, transaction_start_time, id)
