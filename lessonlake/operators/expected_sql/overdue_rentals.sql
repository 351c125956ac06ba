-- Open rentals whose lease ended before 2025-06-01 00:00, with whole days overdue.
SELECT id AS rental_id, student_id, rentable_instrument_id AS item_id, lease_end_time,
       CAST(floor(epoch(TIMESTAMP '2025-06-01 00:00:00' - lease_end_time) / 86400) AS INTEGER) AS days_overdue
FROM rentals
WHERE return_time IS NULL AND lease_end_time IS NOT NULL AND lease_end_time < TIMESTAMP '2025-06-01 00:00:00'
  AND time_of_rent <= TIMESTAMP '2025-06-01 00:00:00'
