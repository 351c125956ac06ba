"""Data-quality jobs: declared keys, required values, references, lengths and business rules.

Parquet tables enforce none of the school's constraints, so each rule is a
job that returns its violations. Checks are grouped so that every table is
scanned once per kind of check, and counts are aggregated before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import add_months_keep_time, rtrim_blanks
from ..functions.intervals import hour_bucket, overlapping_pairs_within, pairs_at_times
from ..sources.storage import cut_lineage
from ..sources.tables import School
from .common import deal_by_key, dimension, settings_row
from .pricing import unpriced_sessions

VIOLATION_COLUMNS = ["table", "rule", "key", "occurrences"]


def _text(c) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("")) if isinstance(c, str) else F.coalesce(c.cast("string"), F.lit(""))


def key_of(*cols) -> F.Column:
    """Key parts as text joined by '|' (NULL parts as empty text, so positions are kept)."""
    return F.concat_ws("|", *[_text(c) for c in cols])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Declared primary and unique keys: (table, key columns). The identity
# number is compared without trailing blanks.
UNIQUE_RULES = [
    ("dimension_entry", ["id"]), ("dimension_entry", ["kind", "name"]),
    ("system_configuration", ["config_key"]), ("price_list", ["id"]),
    ("person", ["id"]), ("person", ["personal_identity_number"]), ("person", ["student_id"]),
    ("person", ["instructor_id"]), ("contact_link", ["contact_person_id", "student_id"]),
    ("sibling", ["sibling_1", "sibling_2"]), ("lesson_session", ["id"]), ("lesson_detail", ["id"]),
    ("student_booking", ["student_id", "session_id"]), ("rentable_instrument", ["id"]), ("rentals", ["id"]),
]


def _key_entries(t: School, with_text: bool) -> DataFrame:
    """(table, rule, hash[, key]) for every complete key value of every row; each table is scanned once."""
    by_table: dict[str, list[list[str]]] = {}
    for table, cols in UNIQUE_RULES:
        by_table.setdefault(table, []).append(cols)
    found = []
    for table, rules in by_table.items():
        entries = []
        for cols in rules:
            parts = [rtrim_blanks(c) if c == "personal_identity_number" else F.col(c) for c in cols]
            complete = reduce(lambda x, y: x & y, [c.isNotNull() for c in parts])
            text = [key_of(*parts).alias("key")] if with_text else []
            entries.append(F.when(complete, F.struct(F.lit(",".join(cols)).alias("rule"), F.xxhash64(*parts).alias("hash"),
                                                     *text)))
        found.append(t.table(table).select(F.lit(table).alias("table"), F.inline(F.array_compact(F.array(*entries)))))
    return _union(found)


def check_unique(t: School) -> DataFrame:
    """Key values held by two or more rows, per declared key; keys with a NULL part never count.

    Nearly all keys are unique, so a first pass counts only their hashes. Key
    texts are made, sent and counted only for the hashes that repeat.
    """
    repeated = cut_lineage(_key_entries(t, False).groupBy("table", "rule", "hash").agg(F.count(F.lit(1)).alias("n"))
                           .where(F.col("n") > 1).drop("n"))
    return (_key_entries(t, True).join(repeated, ["table", "rule", "hash"], "left_semi").groupBy("table", "rule", "key")
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def _kind_is(*kinds):
    return F.col("kind").isin(list(kinds))


def _required(t: School) -> list[tuple[str, list[str], list[tuple[str, F.Column]]]]:
    """(table, key columns, [(column, condition under which it is required)])."""
    always = F.lit(True)
    return [
        ("person", ["id"], [(c, always) for c in ("personal_identity_number", "first_name", "last_name", "street",
                                                  "zip", "city", "phone", "email")]),
        ("contact_link", ["contact_person_id", "student_id"],
         [(c, always) for c in ("first_name", "last_name", "phone", "email", "relation")]),
        ("lesson_session", ["id"], [(c, always) for c in ("course_type_id", "instructor_id", "start_time",
                                                          "end_time")]),
        ("lesson_detail", ["id"], [
            ("instrument_id", _kind_is("individual", "group")), ("skill_level_id", _kind_is("individual", "group")),
            ("min_nr_of_students", _kind_is("group", "ensemble")), ("max_nr_of_students", _kind_is("group", "ensemble")),
            ("genre_id", _kind_is("ensemble"))]),
        ("student_booking", ["student_id", "session_id"], [("student_id", always), ("session_id", always)]),
        ("rentable_instrument", ["id"], [("instrument_id", always), ("brand_id", always)]),
        ("rentals", ["id"], [(c, always) for c in ("student_id", "rentable_instrument_id", "time_of_rent",
                                                   "lease_end_time")]),
        ("price_list", ["id"], [("price", always), ("valid_start_time", always), ("transaction_start_time", always),
                                ("course_type_id", F.col("list_kind") == "lesson"),
                                ("instrument_id", F.col("list_kind") == "rental")]),
    ]


def check_not_null(t: School) -> DataFrame:
    """Missing required values: one row per (table, column, row key), counting the rows. One scan per table."""
    out = []
    for table, keys, rules in _required(t):
        df = t.table(table)
        failed = F.array(*[F.when(F.col(c).isNull() & F.coalesce(cond, F.lit(False)), F.lit(c)) for c, cond in rules])
        x = (df.select(key_of(*keys).alias("key"), F.explode(failed).alias("rule"))
             .where(F.col("rule").isNotNull()))
        out.append(x.select(F.lit(table).alias("table"), "rule", "key"))
    return _union(out).groupBy("table", "rule", "key").agg(F.count(F.lit(1)).alias("occurrences"))


# Declared references: (table, referring column, target). A trailing "[]" marks an array column whose
# elements refer; targets are a table column or a dimension kind.
FOREIGN_KEYS = [
    ("sibling", "sibling_1", "person.student_id"), ("sibling", "sibling_2", "person.student_id"),
    ("contact_link", "student_id", "person.student_id"), ("student_booking", "student_id", "person.student_id"),
    ("rentals", "student_id", "person.student_id"), ("lesson_session", "instructor_id", "person.instructor_id"),
    ("lesson_detail", "session_id", "lesson_session.id"), ("student_booking", "session_id", "lesson_session.id"),
    ("rentals", "rentable_instrument_id", "rentable_instrument.id"),
    ("lesson_session", "course_type_id", "course_type"), ("price_list", "course_type_id", "course_type"),
    ("lesson_detail", "instrument_id", "instrument"), ("rentable_instrument", "instrument_id", "instrument"),
    ("price_list", "instrument_id", "instrument"), ("person", "instrument_ids[]", "instrument"),
    ("lesson_detail", "skill_level_id", "skill_level"), ("price_list", "skill_level_id", "skill_level"),
    ("lesson_detail", "genre_id", "genre"), ("rentable_instrument", "brand_id", "brand"),
]


def _fk_targets(t: School) -> DataFrame:
    """(target, v): every id a reference may name, tagged by its target."""
    p = t.person
    parts = [
        p.where(F.col("student_id").isNotNull()).select(F.lit("person.student_id").alias("target"),
                                                        F.col("student_id").alias("v")),
        p.where(F.col("instructor_id").isNotNull()).select(F.lit("person.instructor_id").alias("target"),
                                                           F.col("instructor_id").alias("v")),
        t.lesson_session.select(F.lit("lesson_session.id").alias("target"), F.col("id").alias("v")),
        t.rentable_instrument.select(F.lit("rentable_instrument.id").alias("target"), F.col("id").alias("v")),
        t.dimension_entry.select(F.col("kind").alias("target"), F.col("id").alias("v")),
    ]
    return _union(parts)


def check_foreign_keys(t: School) -> DataFrame:
    """References to no row of the target table or dimension kind; NULL references pass.

    The references of a table are read in one scan. They meet the ids that
    they may name in one aggregation per (target, value), which counts the
    references of each rule: values that are no id of their target are missing.
    """
    parts = [_fk_targets(t).withColumn("rule", F.lit(None).cast("int"))]
    by_table: dict[str, list[F.Column]] = {}
    by_target: dict[str, list[tuple[str, str]]] = {}  # A rule's number is its place below its target.
    for table, col, target in FOREIGN_KEYS:
        name, rules = col.removesuffix("[]"), by_target.setdefault(target, [])
        tags = F.lit(target).alias("target"), F.lit(len(rules)).alias("rule")
        if col.endswith("[]"):
            parts.append(t.table(table).select(F.explode(name).alias("v"), *tags))
        else:
            by_table.setdefault(table, []).append(F.struct(F.col(name).alias("v"), *tags))
        rules.append((table, f"{name}->{target}"))
    parts += [t.table(table).select(F.inline(F.array(*references))) for table, references in by_table.items()]
    counts = [F.count_if(F.col("rule") == n).alias(f"_{n}") for n in range(max(map(len, by_target.values())))]
    missing = (_union(parts).where(F.col("v").isNotNull()).groupBy("target", "v")
               .agg(F.count_if(F.col("rule").isNull()).alias("_ids"), *counts).where(F.col("_ids") == 0))
    found = [F.when(F.col("target") == target, F.struct(
                 F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.col("v").cast("string").alias("key"),
                 F.col(f"_{n}").alias("occurrences")))
             for target, rules in by_target.items() for n, (table, rule) in enumerate(rules)]
    return missing.select(F.inline(F.array(*found))).where(F.col("occurrences") > 0)


def check_sibling_order(t: School) -> DataFrame:
    """Sibling rows pairing a student with itself or storing the larger id first."""
    s = t.sibling.where(F.col("sibling_1") >= F.col("sibling_2"))
    return (s.groupBy("sibling_1", "sibling_2").agg(F.count(F.lit(1)).alias("occurrences"))
            .select("sibling_1", "sibling_2",
                    F.when(F.col("sibling_1") == F.col("sibling_2"), "self").otherwise("reversed").alias("problem"),
                    "occurrences"))


def repair_siblings(t: School) -> DataFrame:
    """The sibling table in canonical form: each unordered pair once, smaller id first, no self-pairs."""
    s = t.sibling.where(F.col("sibling_1") != F.col("sibling_2"))
    return s.select(F.least("sibling_1", "sibling_2").alias("sibling_1"),
                    F.greatest("sibling_1", "sibling_2").alias("sibling_2")).distinct()


# Declared maximum lengths in characters: (table, key columns, column, limit).
LENGTH_RULES = [
    ("person", ["id"], "personal_identity_number", 13),
    ("person", ["id"], "first_name", 100), ("person", ["id"], "last_name", 100),
    ("person", ["id"], "street", 100), ("person", ["id"], "city", 100), ("person", ["id"], "email", 100),
    ("person", ["id"], "zip", 10), ("person", ["id"], "phone", 50),
    ("contact_link", ["contact_person_id", "student_id"], "first_name", 100),
    ("contact_link", ["contact_person_id", "student_id"], "last_name", 100),
    ("contact_link", ["contact_person_id", "student_id"], "email", 100),
    ("contact_link", ["contact_person_id", "student_id"], "relation", 100),
    ("contact_link", ["contact_person_id", "student_id"], "phone", 50),
    ("dimension_entry", ["id"], "name", 100),
]


def check_lengths(t: School) -> DataFrame:
    """Text values longer than their declared maximum (identity numbers without trailing blanks)."""
    out = []
    by_table: dict[str, list] = {}
    for table, keys, col, limit in LENGTH_RULES:
        by_table.setdefault(table, []).append((keys, col, limit))
    for table, rules in by_table.items():
        keys = rules[0][0]
        df = t.table(table)
        checks = []
        for _, col, limit in rules:
            val = rtrim_blanks(col) if col == "personal_identity_number" else F.col(col)
            n = F.length(val)
            checks.append(F.when(n > limit, F.struct(F.lit(col).alias("rule"), n.cast("int").alias("length"))))
        x = df.select(key_of(*keys).alias("key"), F.explode(F.array(*checks)).alias("_v")).where(
            F.col("_v").isNotNull())
        out.append(x.select(F.lit(table).alias("table"), F.col("_v.rule").alias("rule"), "key",
                            F.col("_v.length").alias("length")).distinct())
    return _union(out)


# ---- business rules -------------------------------------------------------------------------------

RENTAL_BUCKET_HOURS = 24 * 31


def double_rented_items(t: School) -> DataFrame:
    """Pairs of rentals of one item whose periods [time_of_rent, return_time) overlap.

    Open rentals run to the latest rent start, which is as far as a partner
    can begin; periods are bucketed by month so only rentals sharing the
    month of the later start are compared.
    """
    r = (t.rentals.where(F.col("return_time").isNull() | (F.col("return_time") > F.col("time_of_rent")))
         .select(F.col("id").alias("rid"), F.col("rentable_instrument_id").alias("item_id"), "time_of_rent",
                 "return_time"))
    horizon = r.agg(F.max("time_of_rent").alias("_h"))
    r = r.crossJoin(F.broadcast(horizon)).withColumn("_end", F.coalesce("return_time", "_h")).drop("_h")
    lo = r.withColumn("bucket", F.explode(F.sequence(hour_bucket("time_of_rent", RENTAL_BUCKET_HOURS),
                                                     hour_bucket("_end", RENTAL_BUCKET_HOURS))))
    a = lo.select("item_id", "bucket", F.col("rid").alias("rental_id_1"), F.col("time_of_rent").alias("s1"),
                  F.col("return_time").alias("e1"))
    b = lo.select("item_id", "bucket", F.col("rid").alias("rental_id_2"), F.col("time_of_rent").alias("s2"),
                  F.col("return_time").alias("e2"))
    j = a.join(b, ["item_id", "bucket"]).where(F.col("rental_id_1") < F.col("rental_id_2"))
    ov = ((F.col("e2").isNull() | (F.col("s1") < F.col("e2"))) & (F.col("e1").isNull() | (F.col("s2") < F.col("e1"))))
    first_common = hour_bucket(F.greatest("s1", "s2"), RENTAL_BUCKET_HOURS)
    return j.where(ov & (F.col("bucket") == first_common)).select("item_id", "rental_id_1", "rental_id_2")


def overlong_leases(t: School, months: int = 12) -> DataFrame:
    """Rentals whose lease ends later than ``months`` calendar months after the rent (day clamped)."""
    r = t.rentals.where(F.col("lease_end_time").isNotNull())
    return (r.where(F.col("lease_end_time") > add_months_keep_time(F.col("time_of_rent"), F.lit(months)))
            .select(F.col("id").alias("rental_id"), "student_id", "time_of_rent", "lease_end_time"))


def over_limit_students(t: School) -> DataFrame:
    """Students holding more open rentals than ``max_rentables_per_student``; empty without the setting."""
    lim = settings_row(t).select(F.col("max_rentables_per_student").alias("_lim")).where(F.col("_lim").isNotNull())
    c = (t.rentals.where(F.col("return_time").isNull()).groupBy("student_id")
         .agg(F.count(F.lit(1)).alias("open_rentals")))
    return c.crossJoin(F.broadcast(lim)).where(F.col("open_rentals") > F.col("_lim")).select(
        "student_id", "open_rentals")


def _distinct_students_per_session(t: School) -> DataFrame:
    return (deal_by_key(t.student_booking.select("session_id", "student_id"), "session_id").distinct()
            .groupBy("session_id").agg(F.count(F.lit(1)).alias("students")))


def crowded_individual_lessons(t: School) -> DataFrame:
    """Individual sessions booked by more than one distinct student."""
    ct = dimension(t, "course_type", "course_type_id", "_n").where(F.col("_n") == "individual").select("course_type_id")
    s = t.lesson_session.join(ct, "course_type_id", "left_semi").select(F.col("id").alias("session_id"))
    return _distinct_students_per_session(t).where(F.col("students") > 1).join(s, "session_id", "left_semi")


def session_capacity_violations(t: School) -> DataFrame:
    """Group and ensemble detail rows whose distinct booked students fall below the minimum or exceed the maximum."""
    d = t.lesson_detail.where(_kind_is("group", "ensemble") & F.col("min_nr_of_students").isNotNull()
                              & F.col("max_nr_of_students").isNotNull())
    c = _distinct_students_per_session(t).withColumnRenamed("students", "booked")
    x = d.join(c, "session_id", "left").withColumn("booked", F.coalesce("booked", F.lit(0)).cast("long"))
    v = F.explode(F.array(F.when(F.col("booked") < F.col("min_nr_of_students"), F.lit("below_min")),
                          F.when(F.col("booked") > F.col("max_nr_of_students"), F.lit("over_max"))))
    return (x.select(F.col("id").alias("detail_id"), "session_id", "booked", "min_nr_of_students",
                     "max_nr_of_students", v.alias("violation")).where(F.col("violation").isNotNull()))


def _instructor_sessions(t: School) -> DataFrame:
    return t.lesson_session.where(F.col("instructor_id").isNotNull()).withColumnRenamed("id", "session_id")


def _student_sessions(t: School) -> DataFrame:
    b = t.student_booking.select("student_id", "session_id").distinct()
    return b.join(t.lesson_session.select(F.col("id").alias("session_id"), "start_time", "end_time"), "session_id")


def instructor_overlaps(t: School) -> DataFrame:
    """Pairs of sessions of one instructor whose (ordered) intervals overlap."""
    return overlapping_pairs_within(_instructor_sessions(t), "instructor_id", "session_id", "start_time", "end_time")


def student_overlaps(t: School) -> DataFrame:
    """Pairs of overlapping sessions booked by the same student (repeated bookings once)."""
    return overlapping_pairs_within(_student_sessions(t), "student_id", "session_id", "start_time", "end_time")


def reversed_sessions(t: School) -> DataFrame:
    return t.lesson_session.where(F.col("end_time") < F.col("start_time")).select(
        F.col("id").alias("session_id"), "start_time", "end_time")


def _instructor_overlap_rows(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.lit("instructor_overlaps").alias("rule"), key_of("session_id_1", "session_id_2").alias("key"))


def _student_overlap_rows(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.lit("student_overlaps").alias("rule"),
                        key_of("student_id", "session_id_1", "session_id_2").alias("key"))


def audit_without_overlaps(t: School) -> DataFrame:
    """The violations of all rules but overlapping sessions, as (rule, key)."""
    return _union([
        double_rented_items(t).select(F.lit("double_rented_items").alias("rule"),
                                      key_of("rental_id_1", "rental_id_2").alias("key")),
        overlong_leases(t).select(F.lit("overlong_leases").alias("rule"), key_of("rental_id").alias("key")),
        over_limit_students(t).select(F.lit("over_limit_students").alias("rule"), key_of("student_id").alias("key")),
        unpriced_sessions(t).select(F.lit("unpriced_sessions").alias("rule"),
                                    key_of("session_id", "detail_id").alias("key")),
        crowded_individual_lessons(t).select(F.lit("crowded_individual_lessons").alias("rule"),
                                             key_of("session_id").alias("key")),
        session_capacity_violations(t).select(F.col("violation").alias("rule"), key_of("detail_id").alias("key")),
        reversed_sessions(t).select(F.lit("reversed_sessions").alias("rule"), key_of("session_id").alias("key")),
    ])


def audit_rules(t: School) -> DataFrame:
    """Every business-rule violation in one (rule, key) table."""
    return _union([audit_without_overlaps(t), _instructor_overlap_rows(instructor_overlaps(t)),
                   _student_overlap_rows(student_overlaps(t))])


def sessions_by_holder(t: School) -> dict[str, DataFrame]:
    """The sessions of every instructor and of every student: their id, session_id, start and end, in order."""
    return {who: rows.select(f"{who}_id", "session_id", F.least("start_time", "end_time").alias("start"),
                             F.greatest("start_time", "end_time").alias("end")).where(F.col("start").isNotNull())
            for who, rows in (("instructor", _instructor_sessions(t)), ("student", _student_sessions(t)))}


def audit_from_times(rest: DataFrame, sessions: dict[str, DataFrame], times: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``audit_rules`` from ``audit_without_overlaps``, ``sessions_by_holder`` and their overlapping times."""
    instructors, students = (pairs_at_times(sessions[who], times[who], f"{who}_id", "session_id")
                             for who in ("instructor", "student"))
    return _union([rest, _instructor_overlap_rows(instructors), _student_overlap_rows(students)])


# ---- deletes --------------------------------------------------------------------------------------

def _requested_persons(t: School, delete_ids) -> DataFrame:
    if isinstance(delete_ids, DataFrame):
        ids = delete_ids.select(F.col(delete_ids.columns[0]).cast("long").alias("person_id"))
    else:
        ids = t.spark.createDataFrame([(int(i),) for i in delete_ids], "person_id long")
    return ids.distinct()


def blocked_deletes(t: School, delete_ids) -> DataFrame:
    """For requested person deletions, the non-cascading references that block them, per table."""
    p = (_requested_persons(t, delete_ids)
         .join(t.person.select(F.col("id").alias("person_id"), "student_id", "instructor_id"), "person_id"))
    # References of other persons go before the counts, so few requests cost little.
    students, instructors = p.select("student_id"), p.select("instructor_id")
    bk = t.student_booking.join(students, "student_id", "left_semi").groupBy("student_id").agg(
        F.count(F.lit(1)).alias("references"))
    rn = t.rentals.join(students, "student_id", "left_semi").groupBy("student_id").agg(
        F.count(F.lit(1)).alias("references"))
    ss = t.lesson_session.join(instructors, "instructor_id", "left_semi").groupBy("instructor_id").agg(
        F.count(F.lit(1)).alias("references"))
    parts = [
        p.join(bk, "student_id").select("person_id", F.lit("student_booking").alias("blocking_table"), "references"),
        p.join(rn, "student_id").select("person_id", F.lit("rentals").alias("blocking_table"), "references"),
        p.join(ss, "instructor_id").select("person_id", F.lit("lesson_session").alias("blocking_table"),
                                           "references"),
    ]
    return _union(parts).groupBy("person_id", "blocking_table").agg(F.sum("references").alias("references"))


def cascade_plan(t: School, delete_ids) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(removed persons, removed sibling rows, removed contact links) for unblocked requested persons."""
    req = _requested_persons(t, delete_ids)
    blocked = blocked_deletes(t, req).select("person_id").distinct()
    persons = (t.person.join(req.withColumnRenamed("person_id", "id"), "id", "left_semi")
               .join(blocked.withColumnRenamed("person_id", "id"), "id", "left_anti"))
    sids = persons.where(F.col("student_id").isNotNull()).select(F.col("student_id").alias("_sid")).distinct()
    s1 = sids.select(F.col("_sid").alias("sibling_1"))
    s2 = sids.select(F.col("_sid").alias("sibling_2"))
    sib = t.sibling
    sib_removed = (sib.join(s1, "sibling_1", "left_semi")
                   .unionByName(sib.join(s2, "sibling_2", "left_semi").join(s1, "sibling_1", "left_anti")))
    links = t.contact_link.join(sids.withColumnRenamed("_sid", "student_id"), "student_id", "left_semi")
    return persons, sib_removed, links


def cascade_delete(t: School, delete_ids) -> DataFrame:
    """Rows removed by deleting the requested persons with everything that cascades from them."""
    persons, sib, links = cascade_plan(t, delete_ids)
    parts = [
        persons.groupBy(key_of("id").alias("key")).agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit("person").alias("table"), F.lit("cascade").alias("rule"), "key", "occurrences"),
        sib.groupBy(key_of("sibling_1", "sibling_2").alias("key")).agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit("sibling").alias("table"), F.lit("cascade").alias("rule"), "key", "occurrences"),
        links.groupBy(key_of("contact_person_id", "student_id").alias("key")).agg(
            F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit("contact_link").alias("table"), F.lit("cascade").alias("rule"), "key", "occurrences"),
    ]
    return _union(parts)


def tables_after_cascade(t: School, delete_ids) -> dict[str, DataFrame]:
    """The person, sibling and contact_link tables without the rows a cascade removes."""
    persons, _, _ = cascade_plan(t, delete_ids)
    sids = persons.where(F.col("student_id").isNotNull()).select(F.col("student_id").alias("_sid")).distinct()
    person = t.person.join(persons.select("id"), "id", "left_anti")
    s1 = sids.select(F.col("_sid").alias("sibling_1"))
    s2 = sids.select(F.col("_sid").alias("sibling_2"))
    sib = t.sibling.join(s1, "sibling_1", "left_anti").join(s2, "sibling_2", "left_anti")
    links = t.contact_link.join(sids.withColumnRenamed("_sid", "student_id"), "student_id", "left_anti")
    return {"person": person, "sibling": sib, "contact_link": links}
