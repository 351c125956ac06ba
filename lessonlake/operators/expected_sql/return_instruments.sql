-- Return commands decided in seq order: missing, unknown rental, already returned, before the rent, accepted.
WITH r AS (SELECT DISTINCT seq, received_at, rental_id FROM request_log WHERE action = 'return_instrument'),
j AS (SELECT r.*, x.time_of_rent, x.return_time AS stored, x.id IS NOT NULL AS known
      FROM r LEFT JOIN rentals x ON x.id = r.rental_id),
f AS (SELECT rental_id, min(seq) AS acc FROM j WHERE known AND stored IS NULL AND received_at >= time_of_rent
      GROUP BY rental_id),
y AS (
  SELECT j.seq, j.rental_id, j.received_at,
         CASE WHEN j.rental_id IS NULL THEN 'missing' WHEN NOT j.known THEN 'unknown_rental'
              WHEN j.stored IS NOT NULL OR (f.acc IS NOT NULL AND j.seq > f.acc) THEN 'already_returned'
              WHEN j.received_at < j.time_of_rent THEN 'before_rent' END AS reason
  FROM j LEFT JOIN f ON f.rental_id = j.rental_id)
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, rental_id,
       CASE WHEN reason IS NULL THEN received_at END AS return_time
FROM y
