-- Text values longer than their declared maximum.
SELECT DISTINCT 'person' AS "table", 'personal_identity_number' AS rule, CAST(id AS VARCHAR) AS key, CAST(length(rtrim(personal_identity_number)) AS INTEGER) AS length
FROM person WHERE length(rtrim(personal_identity_number)) > 13
UNION ALL
SELECT DISTINCT 'person' AS "table", 'first_name' AS rule, CAST(id AS VARCHAR) AS key, CAST(length(first_name) AS INTEGER) AS length
FROM person WHERE length(first_name) > 100
UNION ALL
SELECT DISTINCT 'person' AS "table", 'last_name' AS rule, CAST(id AS VARCHAR) AS key, CAST(length(last_name) AS INTEGER) AS length
FROM person WHERE length(last_name) > 100
UNION ALL
SELECT DISTINCT 'person' AS "table", 'street' AS rule, CAST(id AS VARCHAR) AS key, CAST(length(street) AS INTEGER) AS length
FROM person WHERE length(street) > 100
UNION ALL
SELECT DISTINCT 'person' AS "table", 'city' AS rule, CAST(id AS VARCHAR) AS key, CAST(length(city) AS INTEGER) AS length
FROM person WHERE length(city) > 100
UNION ALL
SELECT DISTINCT 'person' AS "table", 'email' AS rule, CAST(id AS VARCHAR) AS key, CAST(length(email) AS INTEGER) AS length
FROM person WHERE length(email) > 100
UNION ALL
SELECT DISTINCT 'person' AS "table", 'zip' AS rule, CAST(id AS VARCHAR) AS key, CAST(length(zip) AS INTEGER) AS length
FROM person WHERE length(zip) > 10
UNION ALL
SELECT DISTINCT 'person' AS "table", 'phone' AS rule, CAST(id AS VARCHAR) AS key, CAST(length(phone) AS INTEGER) AS length
FROM person WHERE length(phone) > 50
UNION ALL
SELECT DISTINCT 'contact_link' AS "table", 'first_name' AS rule, CAST(contact_person_id AS VARCHAR) || '|' || CAST(student_id AS VARCHAR) AS key, CAST(length(first_name) AS INTEGER) AS length
FROM contact_link WHERE length(first_name) > 100
UNION ALL
SELECT DISTINCT 'contact_link' AS "table", 'last_name' AS rule, CAST(contact_person_id AS VARCHAR) || '|' || CAST(student_id AS VARCHAR) AS key, CAST(length(last_name) AS INTEGER) AS length
FROM contact_link WHERE length(last_name) > 100
UNION ALL
SELECT DISTINCT 'contact_link' AS "table", 'email' AS rule, CAST(contact_person_id AS VARCHAR) || '|' || CAST(student_id AS VARCHAR) AS key, CAST(length(email) AS INTEGER) AS length
FROM contact_link WHERE length(email) > 100
UNION ALL
SELECT DISTINCT 'contact_link' AS "table", 'relation' AS rule, CAST(contact_person_id AS VARCHAR) || '|' || CAST(student_id AS VARCHAR) AS key, CAST(length(relation) AS INTEGER) AS length
FROM contact_link WHERE length(relation) > 100
UNION ALL
SELECT DISTINCT 'contact_link' AS "table", 'phone' AS rule, CAST(contact_person_id AS VARCHAR) || '|' || CAST(student_id AS VARCHAR) AS key, CAST(length(phone) AS INTEGER) AS length
FROM contact_link WHERE length(phone) > 50
UNION ALL
SELECT DISTINCT 'dimension_entry' AS "table", 'name' AS rule, CAST(id AS VARCHAR) AS key, CAST(length(name) AS INTEGER) AS length
FROM dimension_entry WHERE length(name) > 100
