-- Households of two or more students sharing last name and address; oversized above 6 students.
SELECT last_name, street, zip, city, count(DISTINCT student_id) AS students,
       CAST(count(DISTINCT student_id) * (count(DISTINCT student_id) - 1) // 2 AS BIGINT) AS pairs,
       count(DISTINCT student_id) > 6 AS oversized
FROM person
WHERE student_id IS NOT NULL AND last_name IS NOT NULL AND street IS NOT NULL AND zip IS NOT NULL
  AND city IS NOT NULL
GROUP BY last_name, street, zip, city HAVING count(DISTINCT student_id) >= 2
