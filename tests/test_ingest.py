"""Registration and catalogue jobs against serial rules and their own laws."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from lessonlake.operators import ingest
from lessonlake.sources.tables import School

from .serial import _none, commands, dims, read

LIMITS = {"first_name": 100, "last_name": 100, "street": 100, "city": 100, "email": 100, "zip": 10, "phone": 50}
FIELDS = ["pin", "first_name", "last_name", "street", "zip", "city", "phone", "email"]


@pytest.mark.parametrize("action,job", [("add_student", "add_students"), ("add_instructor", "add_instructors")])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registration_equals_serial(spark, data_root, folder, action, job):
    d = os.path.join(data_root, folder)
    t = School.load(spark, d)
    res = getattr(ingest, job)(t)
    got = {r.seq: r for r in res.outcome.collect()}
    pins = set(p.rstrip(" ") for p in read(d, "person")["personal_identity_number"] if p is not None)
    for r in commands(d, action):
        vals = {k: _none(r[k]) for k in FIELDS}
        if any(v is None for v in vals.values()):
            want = "missing"
        elif len(vals["pin"].rstrip(" ")) > 13 or any(len(vals[k]) > n for k, n in LIMITS.items()):
            want = "too_long"
        elif vals["pin"].rstrip(" ") in pins:
            want = "duplicate_pin"
        else:
            want = None
            pins.add(vals["pin"].rstrip(" "))
        assert got[r["seq"]].reason == want, r["seq"]
    new = res.appended["person"]
    stored = t.person.agg(F.max("id")).first()[0]
    ids = [x.id for x in new.collect()]
    assert len(ids) == len(set(ids)) and (not ids or min(ids) > stored)


def test_instructor_instruments_equal_serial(spark, sf001):
    res = ingest.add_instructor_instruments(School.load(spark, sf001))
    got = {r.seq: r for r in res.outcome.collect()}
    d = dims(sf001)
    person = read(sf001, "person")
    taught = {}
    for iid, lst in zip(person["instructor_id"], person["instrument_ids"]):
        if not _none(iid) is None:
            taught[int(iid)] = set(int(x) for x in (lst if lst is not None else []))
    names = {}
    for f, l, iid in zip(person["first_name"], person["last_name"], person["instructor_id"]):
        names.setdefault((f, l), []).append(_none(iid))
    for r in commands(sf001, "add_instructor_instruments"):
        m = names.get((r["first_name"], r["last_name"]), [])
        with_role = [x for x in m if x is not None]
        lst = r["instruments"]
        if not with_role:
            want = "unknown_instructor"
        elif len(m) >= 2:
            want = "ambiguous"
        elif lst is None:
            want = "missing"
        elif any(x is None or ("instrument", x) not in d for x in lst):
            want = "unknown_instrument"
        else:
            ids = [d[("instrument", x)] for x in lst]
            iid = int(with_role[0])
            if len(set(ids)) < len(ids) or set(ids) & taught.get(iid, set()):
                want = "duplicate"
            else:
                want = None
                taught.setdefault(iid, set()).update(ids)
        assert got[r["seq"]].reason == want, r["seq"]
        if want is None:
            assert list(got[r["seq"]].added_ids) == [d[("instrument", x)] for x in lst]


def test_stock_ids_are_fresh_and_counted(spark, sf001):
    t = School.load(spark, sf001)
    res = ingest.add_stock(t)
    out = res.outcome.collect()
    stored = set(r.id for r in t.rentable_instrument.collect())
    seen = set()
    for r in out:
        if r.status == "accepted":
            assert r.items_added == max(0, next(c for c in commands(sf001, "add_rentable_instrument")
                                                if c["seq"] == r.seq)["quantity"])
            assert len(r.new_item_ids) == r.items_added
            assert not (set(r.new_item_ids) & stored) and not (set(r.new_item_ids) & seen)
            seen |= set(r.new_item_ids)
    assert res.appended["rentable_instrument"].count() == len(seen)


PRICE = re.compile(r"^[0-9]+(\.[0-9]{1,2})?$")


def test_rental_prices_equal_rules(spark, sf001):
    out = {r.seq: r for r in ingest.add_rental_prices(School.load(spark, sf001)).outcome.collect()}
    d = dims(sf001)
    for r in commands(sf001, "add_rental_price"):
        if ("instrument", r["instrument"]) not in d:
            want = "unknown_name"
        elif r["price"] is None or not PRICE.match(r["price"]):
            want = "bad_price"
        else:
            want = None
        assert out[r["seq"]].reason == want
        if want is None:
            assert str(out[r["seq"]].price) == f"{float(r['price']):.2f}"
            assert out[r["seq"]].valid_start_time == r["received_at"].date()


def test_discover_siblings_rerun_finds_nothing(spark, sf0001):
    t = School.load(spark, sf0001)
    new = ingest.discover_siblings(t).outcome
    assert new.count() > 0
    t2 = t.replace(sibling=t.sibling.unionByName(new))
    assert ingest.discover_siblings(t2).outcome.count() == 0


def test_capacity_is_enforced_on_request(spark):
    # Invented school: one ensemble with two seats, one seat already taken, three booking commands.
    import datetime as dt
    from lessonlake.sources.tables import SCHEMAS

    def frame(name, rows):
        cols = [f.name for f in SCHEMAS[name].fields]
        return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])

    start = dt.datetime(2025, 7, 1, 18)
    t = School(
        spark,
        dimension_entry=frame("dimension_entry", [{"id": 3, "kind": "course_type", "name": "ensemble"},
                                                  {"id": 201, "kind": "genre", "name": "classical"}]),
        lesson_session=frame("lesson_session", [{"id": 1, "course_type_id": 3, "instructor_id": 9,
                                                 "start_time": start, "end_time": start + dt.timedelta(hours=1)}]),
        lesson_detail=frame("lesson_detail", [{"id": 1, "session_id": 1, "kind": "ensemble", "genre_id": 201,
                                               "min_nr_of_students": 1, "max_nr_of_students": 2}]),
        student_booking=frame("student_booking", [{"student_id": 100, "session_id": 1}]),
        person=frame("person", [{"id": i, "personal_identity_number": f"20000101-000{i}", "first_name": "A",
                                 "last_name": f"B{i}", "student_id": 100 + i} for i in range(4)]),
        request_log=frame("request_log", [{"seq": 10 + i, "received_at": dt.datetime(2025, 6, 2, 9, i),
                                           "action": "book_ensemble", "pin": f"20000101-000{i}",
                                           "genre": "classical", "start_time": "2025-07-01 18:00"}
                                          for i in (1, 2, 3)]))
    free = {r.seq: r.status for r in ingest.book_ensembles(t).outcome.collect()}
    assert free == {11: "accepted", 12: "accepted", 13: "accepted"}
    capped = ingest.book_ensembles(t, enforce_capacity=True)
    got = {r.seq: (r.status, r.reason) for r in capped.outcome.collect()}
    assert got == {11: ("accepted", None), 12: ("rejected", "full"), 13: ("rejected", "full")}
    assert [(r.student_id, r.session_id) for r in capped.appended["student_booking"].collect()] == [(101, 1)]


def test_returns_rerun_on_merged_table_refuses_all(spark, sf001):
    t = School.load(spark, sf001)
    first = ingest.return_instruments(t)
    accepted = [r.seq for r in first.outcome.collect() if r.status == "accepted"]
    assert accepted
    again = {r.seq: r.reason for r in ingest.return_instruments(t.replace(rentals=first.tables["rentals"])).outcome.collect()}
    assert all(again[s] == "already_returned" for s in accepted)
    merged = {r.id: r.return_time for r in first.tables["rentals"].collect()}
    stored = {r.id: r.return_time for r in t.rentals.collect()}
    changed = {k for k in stored if stored[k] != merged[k]}
    assert changed == {r.rental_id for r in first.outcome.collect() if r.status == "accepted"}
