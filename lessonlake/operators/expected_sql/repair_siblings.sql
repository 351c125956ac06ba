-- The canonical sibling table: each unordered pair once, smaller id first, no self-pairs.
SELECT DISTINCT least(sibling_1, sibling_2) AS sibling_1, greatest(sibling_1, sibling_2) AS sibling_2
FROM sibling WHERE sibling_1 <> sibling_2
