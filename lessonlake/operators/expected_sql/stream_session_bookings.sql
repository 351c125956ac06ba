-- Booking totals per session.
SELECT session_id, count(*) AS booking_rows, count(DISTINCT student_id) AS students,
       min(booked_at) AS first_booked_at, max(booked_at) AS last_booked_at
FROM student_booking GROUP BY session_id
