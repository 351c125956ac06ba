"""Edge cases on small tables built here: time text, overlaps, price specificity, seats, siblings.

All people, names and identity numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lessonlake.functions.expressions import overlaps, parse_price_text, parse_time_text
from lessonlake.operators import integrity, reports
from lessonlake.sources.tables import SCHEMAS, School

T = dt.datetime


def frame(spark, name, rows):
    cols = [f.name for f in SCHEMAS[name].fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


DIMS = [{"id": 1, "kind": "course_type", "name": "individual"}, {"id": 2, "kind": "course_type", "name": "group"},
        {"id": 3, "kind": "course_type", "name": "ensemble"}, {"id": 11, "kind": "skill_level", "name": "beginner"},
        {"id": 13, "kind": "skill_level", "name": "advanced"}, {"id": 101, "kind": "instrument", "name": "piano"},
        {"id": 102, "kind": "instrument", "name": "guitar"}, {"id": 201, "kind": "genre", "name": "classical"},
        {"id": 203, "kind": "genre", "name": "rock"}]


@pytest.mark.parametrize("text,want", [
    ("2025-06-02 10:00", T(2025, 6, 2, 10, 0)), (" 2025-06-02T10:00:30 ", T(2025, 6, 2, 10, 0, 30)),
    ("2025-02-29 10:00", None), ("2024-02-29 23:59:59", T(2024, 2, 29, 23, 59, 59)), ("2025-06-02 24:00", None),
    ("02/06/2025 10:00", None), ("2025-06-02 10:00:60", None), ("2025-06-02", None), (None, None),
    ("2025-06-02 10:00:30\n", None), ("2025-06-02 10:00\n", None)])
def test_time_text(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_time_text("t").alias("x")).first().x
    assert got == want


@pytest.mark.parametrize("text,want", [("12", Decimal("12.00")), ("12.5", Decimal("12.50")), ("12.55", Decimal("12.55")),
                                       ("12,50", None), ("-5", None), ("1.234", None), ("", None), (" 3", None),
                                       ("12.5\n", None)])
def test_price_text(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_price_text("t").alias("x")).first().x
    assert got == want


@pytest.mark.parametrize("a,b,want", [
    ((10, 11), (11, 12), False),   # touching
    ((10, 14), (11, 12), True),    # nested
    ((10, 11), (10, 11), True),    # identical
    ((10, 10), (10, 12), True),    # instant at the start
    ((12, 12), (10, 12), False),   # instant at the end
    ((11, 10), (10, 10.5), True),  # reversed
    ((23, 25), (24, 26), True),    # across midnight
])
def test_overlap_rules(spark, a, b, want):
    def ts(h):
        return T(2025, 1, 1) + dt.timedelta(hours=h)
    df = spark.createDataFrame([(ts(a[0]), ts(a[1]), ts(b[0]), ts(b[1]))],
                               "s1 timestamp_ntz, e1 timestamp_ntz, s2 timestamp_ntz, e2 timestamp_ntz")
    assert df.select(overlaps("s1", "e1", "s2", "e2").alias("o")).first().o is want


def _price(pid, ct, ins, sk, price, vs, ve=None, ts=T(2024, 12, 1), te=None, kind="lesson"):
    return {"id": pid, "list_kind": kind, "course_type_id": ct, "instrument_id": ins, "skill_level_id": sk,
            "price": Decimal(price), "valid_start_time": vs, "valid_end_time": ve, "transaction_start_time": ts,
            "transaction_end_time": te}


def test_seat_labels_and_twins(spark):
    as_of = T(2023, 12, 4, 12)
    sessions = [
        {"id": 1, "course_type_id": 3, "start_time": T(2023, 12, 4, 9), "end_time": T(2023, 12, 4, 10)},   # earlier today
        {"id": 2, "course_type_id": 3, "start_time": T(2023, 12, 6, 18), "end_time": T(2023, 12, 6, 19)},
        {"id": 3, "course_type_id": 3, "start_time": T(2023, 12, 4, 18), "end_time": T(2023, 12, 4, 19)},
        {"id": 4, "course_type_id": 3, "start_time": T(2023, 12, 4, 18), "end_time": T(2023, 12, 4, 19)},  # twin of 3
        {"id": 5, "course_type_id": 3, "start_time": T(2023, 12, 11, 0), "end_time": T(2023, 12, 11, 1)},  # day 7
        {"id": 6, "course_type_id": 3, "start_time": T(2023, 12, 7, 18), "end_time": T(2023, 12, 7, 19)},
    ]
    detail = [{"id": i, "session_id": i, "kind": "ensemble", "genre_id": g, "min_nr_of_students": 1,
               "max_nr_of_students": m} for i, g, m in [(1, 201, 15), (2, 201, 10), (3, 203, 5), (4, 203, 5),  # 3 and 4 are twins: bookings add up
                                                        (5, 201, 3), (6, 201, 2)]]
    bookings = ([{"student_id": s, "session_id": 1} for s in range(10)]
                + [{"student_id": s, "session_id": 2} for s in range(9)]
                + [{"student_id": s, "session_id": 3} for s in range(3)]
                + [{"student_id": s, "session_id": 4} for s in range(2)]
                + [{"student_id": s, "session_id": 6} for s in range(3)])
    t = School(spark, lesson_session=frame(spark, "lesson_session", sessions),
               lesson_detail=frame(spark, "lesson_detail", detail),
               student_booking=frame(spark, "student_booking", bookings),
               dimension_entry=frame(spark, "dimension_entry", DIMS))
    got = [(r.day, r.start_time, r.genre, r.free_seats, r.availability) for r in reports.ensemble_seats(t, as_of).collect()]
    assert got == [("Mon", T(2023, 12, 4, 9), "classical", 5, "Many Seats"),
                   ("Wed", T(2023, 12, 6, 18), "classical", 1, "1 or 2 Seats"),
                   ("Thu", T(2023, 12, 7, 18), "classical", -1, "Many Seats"),
                   ("Mon", T(2023, 12, 4, 18), "rock", 0, "No Seats")]
    per = reports.ensemble_seats(t, as_of, per_session=True).where(F.col("genre") == "rock").collect()
    assert sorted(r.free_seats for r in per) == [2, 3]
    long_ = reports.ensemble_seats_long(t, as_of).collect()
    assert long_[0].day_of_week == "Monday   " and long_[1].availability == "1-2 Seats Left"


def test_sibling_histograms_zero_rows(spark):
    person = [{"id": i, "student_id": i} for i in (1, 2, 3)]
    sibling = [{"sibling_1": 1, "sibling_2": 2}, {"sibling_1": 3, "sibling_2": 3}, {"sibling_1": 2, "sibling_2": 1}]
    t = School(spark, person=frame(spark, "person", person), sibling=frame(spark, "sibling", sibling))
    assert [tuple(r) for r in reports.sibling_histogram(t).collect()] == [(2, 3)]
    assert [tuple(r) for r in reports.sibling_histogram_with_zero(t).collect()] == [(0, 0), (2, 3)]
    order = {(r.sibling_1, r.sibling_2): r.problem for r in integrity.check_sibling_order(t).collect()}
    assert order == {(3, 3): "self", (2, 1): "reversed"}
    assert [tuple(r) for r in integrity.repair_siblings(t).collect()] == [(1, 2)]


def test_missing_references_are_counted_by_rule(spark):
    person = [{"id": 1, "student_id": 5, "instrument_ids": [101, 1, None, 1]}, {"id": 1, "student_id": 5},
              {"id": 2, "instructor_id": 7, "instrument_ids": []}]
    rentals = [{"id": 1, "student_id": 7, "rentable_instrument_id": 5}, {"id": 1, "student_id": 7}, {"id": 2, "student_id": 5}]
    t = School(spark, dimension_entry=frame(spark, "dimension_entry", [*DIMS, {"kind": None, "id": 9}, {"kind": "brand"}]),
               person=frame(spark, "person", person), rentals=frame(spark, "rentals", rentals),
               sibling=frame(spark, "sibling", [{"sibling_1": 5, "sibling_2": 7}, {"sibling_1": 7}, {}]),
               price_list=frame(spark, "price_list", [{"course_type_id": 101, "instrument_id": 101}]))
    found = integrity.check_foreign_keys(t)
    assert found.columns == integrity.VIOLATION_COLUMNS
    assert sorted(map(tuple, found.collect())) == [
        ("person", "instrument_ids->instrument", "1", 2),
        ("price_list", "course_type_id->course_type", "101", 1),
        ("rentals", "rentable_instrument_id->rentable_instrument.id", "5", 1),
        ("rentals", "student_id->person.student_id", "7", 2),
        ("sibling", "sibling_1->person.student_id", "7", 1),
        ("sibling", "sibling_2->person.student_id", "7", 1)]


def test_lessons_for_year_golden(spark):
    # Past sessions of 2023 as (individual, group, ensemble) per month, plus one in 2022 and one after as_of.
    counts = {1: (1, 2, 0), 2: (2, 3, 0), 3: (2, 1, 0), 4: (5, 0, 2), 5: (1, 0, 1), 9: (1, 0, 1), 10: (2, 0, 0),
              11: (2, 0, 0), 12: (1, 0, 3)}
    rows, sid = [], 0
    for m, per in counts.items():
        for ct, n in zip((1, 2, 3), per):
            for _ in range(n):
                sid += 1
                rows.append({"id": sid, "course_type_id": ct, "start_time": T(2023, m, 2, 10),
                             "end_time": T(2023, m, 2, 11)})
    rows.append({"id": 900, "course_type_id": 1, "start_time": T(2022, 5, 1, 10), "end_time": T(2022, 5, 1, 11)})
    rows.append({"id": 901, "course_type_id": 1, "start_time": T(2023, 12, 5, 10), "end_time": T(2023, 12, 5, 11)})
    t = School(spark, lesson_session=frame(spark, "lesson_session", rows),
               dimension_entry=frame(spark, "dimension_entry", DIMS))
    got = [(r.month, r.total) for r in reports.lessons_for_year(t, 2023, T(2023, 12, 4, 12)).collect()]
    assert got == [("Jan", 3), ("Feb", 5), ("Mar", 3), ("Apr", 7), ("May", 2), ("Sep", 2), ("Oct", 2), ("Nov", 2),
                   ("Dec", 4)]


def test_workload_threshold_is_strict(spark):
    rows = []
    for iid, n in ((24, 2), (25, 4), (26, 4), (27, 4), (28, 3)):
        for k in range(n):
            rows.append({"id": iid * 10 + k, "course_type_id": 1, "instructor_id": iid,
                         "start_time": T(2023, 12, 1 + k, 10), "end_time": T(2023, 12, 1 + k, 11)})
    person = [{"id": i, "first_name": f"F{i}", "last_name": f"L{i}", "instructor_id": i} for i in range(24, 29)]
    t = School(spark, lesson_session=frame(spark, "lesson_session", rows), person=frame(spark, "person", person))
    got = [(r.instructor_id, r.nr_of_lessons) for r in reports.instructor_workload(t, 2, T(2023, 12, 4, 12)).collect()]
    assert got == [(25, 4), (26, 4), (27, 4), (28, 3)]


def test_overlong_lease_from_leap_day(spark):
    rentals = [{"id": 1, "student_id": 1, "rentable_instrument_id": 1, "time_of_rent": T(2024, 2, 29, 10),
                "lease_end_time": T(2025, 2, 28, 10)},
               {"id": 2, "student_id": 1, "rentable_instrument_id": 2, "time_of_rent": T(2024, 2, 29, 10),
                "lease_end_time": T(2025, 3, 1, 10)}]
    t = School(spark, rentals=frame(spark, "rentals", rentals))
    assert [r.rental_id for r in integrity.overlong_leases(t).collect()] == [2]
