-- New sibling pairs of students sharing last name, street, zip and city, not yet stored.
WITH s AS (SELECT DISTINCT student_id, last_name, street, zip, city FROM person
           WHERE student_id IS NOT NULL AND last_name IS NOT NULL AND street IS NOT NULL AND zip IS NOT NULL
             AND city IS NOT NULL)
SELECT DISTINCT a.student_id AS sibling_1, b.student_id AS sibling_2
FROM s a JOIN s b ON a.last_name = b.last_name AND a.street = b.street AND a.zip = b.zip AND a.city = b.city
                 AND a.student_id < b.student_id
WHERE NOT EXISTS (SELECT 1 FROM sibling x WHERE x.sibling_1 = a.student_id AND x.sibling_2 = b.student_id)
