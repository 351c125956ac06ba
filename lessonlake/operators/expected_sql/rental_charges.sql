-- One charge per rental and calendar month touched until return or 2025-06-01 00:00, at that month's price.
WITH r AS (
  SELECT id, student_id, rentable_instrument_id, time_of_rent,
         CASE WHEN return_time IS NULL OR return_time > TIMESTAMP '2025-06-01 00:00:00'
              THEN TIMESTAMP '2025-06-01 00:00:00' ELSE return_time END AS e
  FROM rentals WHERE time_of_rent <= TIMESTAMP '2025-06-01 00:00:00'),
m AS (
  SELECT r.*, CAST(unnest(generate_series(date_trunc('month', time_of_rent), date_trunc('month', e),
                                          INTERVAL 1 MONTH)) AS DATE) AS month
  FROM r WHERE e >= time_of_rent),
d AS (
  SELECT m.*, greatest(m.month, CAST(m.time_of_rent AS DATE)) AS day, i.instrument_id
  FROM m LEFT JOIN rentable_instrument i ON i.id = m.rentable_instrument_id),
p AS (
  SELECT d.id, d.month, pl.id AS pid, pl.price,
         row_number() OVER (PARTITION BY d.id, d.month
                            ORDER BY pl.valid_start_time DESC, pl.transaction_start_time DESC, pl.id DESC) AS rn
  FROM d JOIN price_list pl
    ON pl.list_kind = 'rental' AND pl.instrument_id = d.instrument_id AND pl.transaction_end_time IS NULL
   AND pl.valid_start_time <= d.day AND (pl.valid_end_time IS NULL OR d.day <= pl.valid_end_time))
SELECT d.id AS rental_id, d.student_id, d.month, p.pid AS price_id, p.price AS amount
FROM d LEFT JOIN p ON p.id = d.id AND p.month = d.month AND p.rn = 1
