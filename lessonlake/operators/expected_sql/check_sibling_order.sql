-- Sibling rows pairing a student with itself or storing the larger id first.
SELECT sibling_1, sibling_2, CASE WHEN sibling_1 = sibling_2 THEN 'self' ELSE 'reversed' END AS problem,
       count(*) AS occurrences
FROM sibling WHERE sibling_1 >= sibling_2 GROUP BY sibling_1, sibling_2
