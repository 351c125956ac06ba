"""Picks of instructors and items, lesson price commands and the price history, on stored and small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lessonlake.operators import ingest, lookups
from lessonlake.sources.tables import SCHEMAS, School

DIMENSIONS = [(1, "course_type", "individual"), (2, "course_type", "ensemble"), (3, "instrument", "viola"),
              (4, "skill_level", "beginner"), (5, "genre", "jazz")]


def school(spark, **tables):
    """Tables of made-up rows, given as dictionaries of the columns that matter."""
    frames = {n: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[n].names) for r in rows], SCHEMAS[n])
              for n, rows in tables.items()}
    return School(spark, dimension_entry=spark.createDataFrame(DIMENSIONS, SCHEMAS["dimension_entry"]), **frames)


def test_picked_instructors_teach_the_instrument(spark, sf0001):
    t = School.load(spark, sf0001)
    teaching = {}
    for r in t.person.where("instructor_id is not null").collect():
        for i in r.instrument_ids or []:
            teaching.setdefault(i, set()).add(r.instructor_id)
    asked = {r.seq for r in t.request_log.where("action in ('book_individual_lesson', 'add_group_lesson')").collect()}
    rows = lookups.pick_qualified_instructor(t).collect()
    assert len(rows) == len(asked) and {r.seq for r in rows} == asked
    for r in rows:
        known = teaching.get(r.instrument_id, set())
        assert r.instructor_id in known if known else r.instructor_id is None


def test_picked_items_are_free_and_of_the_instrument(spark, sf0001):
    t = School.load(spark, sf0001)
    out = {r.rentable_instrument_id for r in t.rentals.where("return_time is null").collect()}
    free = {}
    for r in t.rentable_instrument.collect():
        if r.id not in out:
            free.setdefault(r.instrument_id, set()).add(r.id)
    asked = {r.seq for r in t.request_log.where("action = 'rent_instrument'").collect()}
    rows = lookups.pick_item(t).collect()
    assert len(rows) == len(asked) and {r.seq for r in rows} == asked
    for r in rows:
        items = free.get(r.instrument_id, set())
        assert r.item_id in items if items else r.item_id is None


@pytest.mark.parametrize("job, skill, instrument, ids", [
    (ingest.add_default_prices, None, None, (None, None)),
    (ingest.add_skill_prices, "beginner", None, (None, 4)),
    (ingest.add_instrument_prices, "beginner", "viola", (3, 4)),
])
def test_lesson_price_commands(spark, job, skill, instrument, ids):
    asked = [("individual", "12.50"), ("individual", "12.5\n"), ("individual", "1.234"), ("solo", "10"), ("ensemble", "7")]
    log = [{"seq": k, "received_at": dt.datetime(2025, 3, 4, 15), "action": "add_lesson_price", "course_type": c,
            "skill": skill, "instrument": instrument, "price": p} for k, (c, p) in enumerate(asked, 1)]
    # Commands of the other two kinds are left to their own jobs.
    log += [{"seq": 10 + k, "received_at": dt.datetime(2025, 3, 4), "action": "add_lesson_price", "course_type": "individual",
             "skill": s, "instrument": i, "price": "1"}
            for k, (s, i) in enumerate([(None, None), ("beginner", None), ("beginner", "viola")]) if (s, i) != (skill, instrument)]
    res = job(school(spark, request_log=log, price_list=[{"id": 40}]))
    out = {r.seq: (r.status, r.reason, r.price, r.price_id) for r in res.outcome.collect()}
    assert out == {1: ("accepted", None, Decimal("12.50"), 41), 2: ("rejected", "bad_price", None, None),
                   3: ("rejected", "bad_price", None, None), 4: ("rejected", "unknown_name", None, None),
                   5: ("accepted", None, Decimal("7.00"), 42)}
    new = {r.id: r for r in res.appended["price_list"].collect()}
    assert sorted(new) == [41, 42]
    r = new[41]
    assert (r.list_kind, r.course_type_id, r.instrument_id, r.skill_level_id) == ("lesson", 1, *ids)
    assert (r.valid_start_time, r.transaction_start_time) == (dt.date(2025, 3, 4), dt.datetime(2025, 3, 4))
    assert r.valid_end_time is None and r.transaction_end_time is None
