"""The reports and lookups for SQL users: temporary views and SQL functions.

``register_school_sql`` registers every school table as a temporary view,
the parameterless reports as views, and the parameterised reports and the
lookups as SQL table and scalar functions. The functions are plain Spark
SQL, so Catalyst optimises a query over them like any other query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import reports
from ..sources.tables import TABLE_NAMES, School

# Every instructor with the instruments they teach and whether one of their sessions overlaps the slot.
INSTRUCTORS = """
  SELECT instructor_id, instrument_ids, max(hit) AS busy FROM (
    SELECT p.instructor_id, p.instrument_ids,
           coalesce(least(s.start_time, s.end_time) = least(slot_start, slot_end)
                    OR (least(s.start_time, s.end_time) < greatest(slot_start, slot_end)
                        AND least(slot_start, slot_end) < greatest(s.start_time, s.end_time)), false) AS hit
    FROM person p LEFT JOIN lesson_session s ON s.instructor_id = p.instructor_id WHERE p.instructor_id IS NOT NULL)
  GROUP BY instructor_id, instrument_ids"""
# Items out on rental.
RENTED = "SELECT rentable_instrument_id AS item FROM rentals WHERE return_time IS NULL"

TABLE_FUNCTIONS = {
    "lessons_for_year": """
CREATE OR REPLACE TEMPORARY FUNCTION lessons_for_year(y INT, as_of TIMESTAMP_NTZ)
RETURNS TABLE (month STRING, total BIGINT, individual BIGINT, `group` BIGINT, ensemble BIGINT)
RETURN SELECT date_format(make_date(y, m, 1), 'MMM'), total, individual, `group`, ensemble FROM (
  SELECT month(s.start_time) AS m, count(*) AS total,
         count(CASE WHEN d.name = 'individual' THEN 1 END) AS individual,
         count(CASE WHEN d.name = 'group' THEN 1 END) AS `group`,
         count(CASE WHEN d.name = 'ensemble' THEN 1 END) AS ensemble
  FROM lesson_session s JOIN dimension_entry d ON d.kind = 'course_type' AND d.id = s.course_type_id
  WHERE s.start_time >= make_timestamp_ntz(y, 1, 1, 0, 0, 0) AND s.start_time < make_timestamp_ntz(y + 1, 1, 1, 0, 0, 0)
    AND s.start_time < as_of
  GROUP BY month(s.start_time)) ORDER BY m""",
    "instructor_workload": """
CREATE OR REPLACE TEMPORARY FUNCTION instructor_workload(threshold INT, as_of TIMESTAMP_NTZ)
RETURNS TABLE (instructor_id BIGINT, first_name STRING, last_name STRING, nr_of_lessons BIGINT)
RETURN SELECT c.instructor_id, p.first_name, p.last_name, c.n FROM (
  SELECT instructor_id, count(*) AS n FROM lesson_session
  WHERE instructor_id IS NOT NULL
    AND start_time >= CAST(trunc(CAST(as_of AS DATE), 'MM') AS TIMESTAMP_NTZ)
    AND start_time < CAST(add_months(trunc(CAST(as_of AS DATE), 'MM'), 1) AS TIMESTAMP_NTZ)
  GROUP BY instructor_id HAVING count(*) > threshold) c
JOIN (SELECT DISTINCT instructor_id, first_name, last_name FROM person WHERE instructor_id IS NOT NULL) p
  ON p.instructor_id = c.instructor_id
ORDER BY c.n DESC, c.instructor_id""",
    "sibling_histogram": """
CREATE OR REPLACE TEMPORARY FUNCTION sibling_histogram()
RETURNS TABLE (nr_siblings BIGINT, students BIGINT)
RETURN SELECT nr, count(*) FROM (
  SELECT s.student_id, coalesce(a.n, 0) AS nr
  FROM (SELECT DISTINCT student_id FROM person WHERE student_id IS NOT NULL) s
  LEFT JOIN (SELECT id, count(*) AS n FROM (SELECT sibling_1 AS id FROM sibling UNION ALL
                                              SELECT sibling_2 FROM sibling) GROUP BY id) a ON a.id = s.student_id)
GROUP BY nr ORDER BY nr""",
}

STORED_YEAR = """
CREATE OR REPLACE TEMPORARY FUNCTION stored_lessons_for_year(y INT)
RETURNS TABLE (month STRING, total INT, individual INT, `group` INT, ensemble INT)
RETURN SELECT month, total, individual, `group`, ensemble FROM stored_lesson_summary WHERE year = y ORDER BY id"""

# Scalar functions: name -> (parameters and result type, query). A lookup without a clear answer gives NULL;
# of several fitting sessions, instructors or items the one with the smallest id is taken.
SCALAR_FUNCTIONS = {
    "student_id_by_identity": ("(pin STRING) RETURNS BIGINT", """
SELECT CASE WHEN count(*) = 1 THEN max(student_id) END FROM person
WHERE rtrim(personal_identity_number) = rtrim(pin)"""),
    "student_id_by_name": ("(first STRING, last STRING) RETURNS BIGINT", """
SELECT CASE WHEN count(*) = 1 THEN max(student_id) END FROM person WHERE first_name = first AND last_name = last"""),
    "instructor_id_by_name": ("(first STRING, last STRING) RETURNS BIGINT", """
SELECT CASE WHEN count(*) = 1 THEN max(instructor_id) END FROM person WHERE first_name = first AND last_name = last"""),
    "dimension_id": ("(of_kind STRING, named STRING) RETURNS BIGINT", """
SELECT max(id) FROM dimension_entry WHERE kind = of_kind AND name = named"""),
    "school_setting": ("(of_key STRING) RETURNS INT", """
SELECT max(config_value) FROM system_configuration WHERE config_key = of_key"""),
    "open_rental_count": ("(student BIGINT) RETURNS BIGINT", """
SELECT count(*) FROM rentals WHERE student_id = student AND return_time IS NULL"""),
    "ensemble_session_id": ("(of_genre STRING, starts TIMESTAMP_NTZ) RETURNS BIGINT", """
SELECT min(s.id) FROM lesson_session s
JOIN dimension_entry c ON c.id = s.course_type_id AND c.kind = 'course_type' AND c.name = 'ensemble'
JOIN lesson_detail d ON d.session_id = s.id AND d.kind = 'ensemble'
JOIN dimension_entry g ON g.id = d.genre_id AND g.kind = 'genre'
WHERE g.name = of_genre AND s.start_time = starts"""),
    "group_session_id": ("(of_instrument STRING, of_skill STRING, starts TIMESTAMP_NTZ) RETURNS BIGINT", """
SELECT min(s.id) FROM lesson_session s
JOIN dimension_entry c ON c.id = s.course_type_id AND c.kind = 'course_type' AND c.name = 'group'
JOIN lesson_detail d ON d.session_id = s.id AND d.kind = 'group'
JOIN dimension_entry i ON i.id = d.instrument_id AND i.kind = 'instrument'
JOIN dimension_entry k ON k.id = d.skill_level_id AND k.kind = 'skill_level'
WHERE i.name = of_instrument AND k.name = of_skill AND s.start_time = starts"""),
    "qualified_instructor_id": ("(instrument BIGINT) RETURNS BIGINT", """
SELECT min(instructor_id) FROM person WHERE array_contains(instrument_ids, instrument)"""),
    "free_instructor_id": ("(slot_start TIMESTAMP_NTZ, slot_end TIMESTAMP_NTZ) RETURNS BIGINT", f"""
SELECT min(instructor_id) FROM ({INSTRUCTORS}) WHERE NOT busy"""),
    "qualified_free_instructor_id": (
        "(instrument BIGINT, slot_start TIMESTAMP_NTZ, slot_end TIMESTAMP_NTZ) RETURNS BIGINT", f"""
SELECT min(instructor_id) FROM ({INSTRUCTORS}) WHERE NOT busy AND array_contains(instrument_ids, instrument)"""),
    "free_item_id": ("(instrument BIGINT, brand BIGINT) RETURNS BIGINT", f"""
SELECT min(i.id) FROM rentable_instrument i LEFT ANTI JOIN ({RENTED}) r ON r.item = i.id
WHERE i.instrument_id = instrument AND (brand IS NULL OR i.brand_id = brand)"""),
    "lesson_price": ("(course_type BIGINT, instrument BIGINT, skill BIGINT, starts TIMESTAMP_NTZ) RETURNS DECIMAL(12, 2)", """
SELECT coalesce(max(struct(instrument_id IS NOT NULL, skill_level_id IS NOT NULL, valid_start_time,
                           transaction_start_time, id, price)).price, 0)
FROM price_list
WHERE list_kind = 'lesson' AND transaction_end_time IS NULL AND course_type_id = course_type
  AND (instrument_id IS NULL OR instrument_id = instrument) AND (skill_level_id IS NULL OR skill_level_id = skill)
  AND CAST(valid_start_time AS TIMESTAMP_NTZ) <= starts
  AND (valid_end_time IS NULL OR starts <= CAST(valid_end_time AS TIMESTAMP_NTZ))"""),
}


def register_school_sql(t: School, as_of, summary: DataFrame | None = None) -> list[str]:
    """Register tables, report views and SQL functions in ``t``'s session; returns the registered names.

    With the stored lesson ``summary``, ``stored_lessons_for_year`` answers
    from it. The function arguments are values; for whole tables of requests
    use the batch lookups.
    """
    names = []
    for name in TABLE_NAMES:
        t.table(name).createOrReplaceTempView(name)
        names.append(name)
    views = {
        "lesson_summary_view": reports.lesson_summary(t, as_of),
        "ensemble_seats_view": reports.ensemble_seats(t, as_of),
        "ensemble_seats_long_view": reports.ensemble_seats_long(t, as_of),
        "instructor_lessons_view": reports.instructor_lessons_since(t, as_of),
        "lessons_by_subtype_view": reports.lessons_by_subtype(t, int(str(as_of)[:4])),
        "sibling_histogram_with_zero_view": reports.sibling_histogram_with_zero(t),
    }
    functions = dict(TABLE_FUNCTIONS)
    if summary is not None:
        views["stored_lesson_summary"] = summary
        functions["stored_lessons_for_year"] = STORED_YEAR
    for name, (signature, query) in SCALAR_FUNCTIONS.items():
        functions[name] = f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{signature} RETURN {query}"
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, sql in functions.items():
        t.spark.sql(sql)
        names.append(name)
    return names


def lessons_for_year_sql(t: School, year: int, as_of) -> DataFrame:
    """The yearly report through the SQL surface."""
    register_school_sql(t, as_of)
    return t.spark.sql(f"SELECT * FROM lessons_for_year({int(year)}, TIMESTAMP_NTZ '{as_of}')")
