-- Unreturned rentals per student, zero when none.
WITH st AS (SELECT DISTINCT student_id FROM person WHERE student_id IS NOT NULL),
o AS (SELECT student_id, count(*) AS n FROM rentals WHERE return_time IS NULL GROUP BY 1)
SELECT st.student_id, CAST(coalesce(o.n, 0) AS INTEGER) AS open_rentals FROM st LEFT JOIN o USING (student_id)
