-- Students with at least the configured number of other siblings, at the rate 0.1000.
WITH e AS (SELECT sibling_1 AS a, sibling_2 AS b FROM sibling WHERE sibling_1 <> sibling_2
           UNION SELECT sibling_2, sibling_1 FROM sibling WHERE sibling_1 <> sibling_2),
c AS (SELECT a AS student_id, count(*) AS n FROM e GROUP BY a),
st AS (SELECT DISTINCT student_id FROM person WHERE student_id IS NOT NULL),
need AS (SELECT max(config_value) FILTER (WHERE config_key = 'min_siblings_for_discount') AS need
         FROM system_configuration)
SELECT st.student_id, CAST(coalesce(c.n, 0) AS BIGINT) AS siblings, CAST(0.1 AS DECIMAL(5, 4)) AS discount_rate
FROM st LEFT JOIN c USING (student_id), need
WHERE need.need IS NOT NULL AND coalesce(c.n, 0) >= need.need
