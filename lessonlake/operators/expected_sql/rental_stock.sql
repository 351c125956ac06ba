-- Items, rented and free per instrument and brand, with the current rental price on 2025-06-01.
WITH o AS (SELECT DISTINCT rentable_instrument_id AS id FROM rentals WHERE return_time IS NULL),
g AS (SELECT i.instrument_id, i.brand_id, count(*) AS total, count(o.id) AS rented
      FROM rentable_instrument i LEFT JOIN o ON o.id = i.id GROUP BY 1, 2),
p AS (SELECT instrument_id, price,
             row_number() OVER (PARTITION BY instrument_id
                                ORDER BY valid_start_time DESC, transaction_start_time DESC, id DESC) AS rn
      FROM price_list
      WHERE list_kind = 'rental' AND transaction_end_time IS NULL AND valid_start_time <= DATE '2025-06-01'
        AND (valid_end_time IS NULL OR DATE '2025-06-01' <= valid_end_time))
SELECT g.instrument_id, g.brand_id, g.total, g.rented, g.total - g.rented AS free, p.price
FROM g LEFT JOIN p ON p.instrument_id = g.instrument_id AND p.rn = 1
