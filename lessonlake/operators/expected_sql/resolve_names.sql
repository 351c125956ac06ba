-- Dimension ids of every named instrument, skill, genre, brand and course type per command.
WITH r AS (SELECT DISTINCT seq, instrument, skill, genre, brand, course_type FROM request_log)
SELECT r.seq, i.id AS instrument_id, k.id AS skill_level_id, g.id AS genre_id, b.id AS brand_id,
       c.id AS course_type_id
FROM r
LEFT JOIN dimension_entry i ON i.kind = 'instrument' AND i.name = r.instrument
LEFT JOIN dimension_entry k ON k.kind = 'skill_level' AND k.name = r.skill
LEFT JOIN dimension_entry g ON g.kind = 'genre' AND g.name = r.genre
LEFT JOIN dimension_entry b ON b.kind = 'brand' AND b.name = r.brand
LEFT JOIN dimension_entry c ON c.kind = 'course_type' AND c.name = r.course_type
