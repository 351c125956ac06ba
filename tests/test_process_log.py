"""The whole-log run: one outcome per command, and lookups that honour command order across actions."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from lessonlake.plans import process_log
from lessonlake.sources.tables import SCHEMAS, School


def _frame(spark, name, rows):
    cols = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def test_one_outcome_per_command(spark, sf0001):
    t = School.load(spark, sf0001)
    out = process_log.process_request_log(t, tempfile.mkdtemp(prefix="lessonlake-log-") + "/run")
    assert out.count() == out.select("seq").distinct().count() == t.request_log.select("seq").distinct().count()


def test_commands_see_only_rows_made_before_them(spark):
    # An invented school and command log: a student registered at seq 20 and an ensemble scheduled at seq 40.
    T = dt.datetime
    person = [{"id": 1, "personal_identity_number": "19800101-1111", "first_name": "Ada", "last_name": "Teach",
               "street": "S", "zip": "1", "city": "C", "instructor_id": 900, "instrument_ids": []}]
    reg = {"pin": "20100101-2222", "first_name": "Bo", "last_name": "Learn", "street": "Road 1", "zip": "12345",
           "city": "Town", "phone": "070-1", "email": "bo@example.invalid"}
    log = [
        {"seq": 10, "received_at": T(2025, 6, 2, 9), "action": "book_ensemble", "pin": reg["pin"], "genre": "rock",
         "start_time": "2025-07-01 18:00"},
        {"seq": 20, "received_at": T(2025, 6, 2, 10), "action": "add_student", **reg},
        {"seq": 30, "received_at": T(2025, 6, 2, 11), "action": "rent_instrument", "pin": reg["pin"],
         "instrument": "guitar", "brand": "Brandx"},
        {"seq": 35, "received_at": T(2025, 6, 2, 12), "action": "book_ensemble", "pin": reg["pin"], "genre": "rock",
         "start_time": "2025-07-01 18:00"},
        {"seq": 40, "received_at": T(2025, 6, 2, 13), "action": "add_ensemble", "genre": "rock",
         "start_time": "2025-07-01 18:00", "end_time": "2025-07-01 19:00", "min_students": 1, "max_students": 5},
        {"seq": 45, "received_at": T(2025, 6, 2, 14), "action": "book_ensemble", "pin": reg["pin"], "genre": "rock",
         "start_time": "2025-07-01 18:00"},
    ]
    dims = [{"id": 1, "kind": "course_type", "name": "individual"}, {"id": 2, "kind": "course_type", "name": "group"},
            {"id": 3, "kind": "course_type", "name": "ensemble"}, {"id": 102, "kind": "instrument", "name": "guitar"},
            {"id": 203, "kind": "genre", "name": "rock"}, {"id": 301, "kind": "brand", "name": "Brandx"}]
    t = School(spark, person=_frame(spark, "person", person), request_log=_frame(spark, "request_log", log),
               dimension_entry=_frame(spark, "dimension_entry", dims),
               system_configuration=_frame(spark, "system_configuration", [
                   {"config_key": "max_rentables_per_student", "config_value": 2},
                   {"config_key": "lease_duration_months", "config_value": 12}]))
    out = {r.seq: (r.status, r.reason) for r in
           process_log.process_request_log(t, tempfile.mkdtemp(prefix="lessonlake-log-") + "/run").collect()}
    assert out[10] == ("rejected", "unknown_student")
    assert out[20] == ("accepted", None)
    assert out[30] == ("rejected", "stock")
    assert out[35] == ("rejected", "unknown_session")
    assert out[40] == ("accepted", None)
    assert out[45] == ("accepted", None)


DIMENSIONS = [{"id": 1, "kind": "course_type", "name": "individual"}, {"id": 2, "kind": "course_type", "name": "group"},
              {"id": 3, "kind": "course_type", "name": "ensemble"}, {"id": 11, "kind": "skill_level", "name": "beginner"},
              {"id": 101, "kind": "instrument", "name": "flute"}, {"id": 102, "kind": "instrument", "name": "guitar"},
              {"id": 301, "kind": "brand", "name": "Brandx"}]
SETTINGS = [{"config_key": "max_rentables_per_student", "config_value": 2},
            {"config_key": "lease_duration_months", "config_value": 12}]
NOON = dt.datetime(2025, 6, 2, 12)


def _run(spark, people, log, **tables):
    t = School(spark, person=_frame(spark, "person", people), request_log=_frame(spark, "request_log", log),
               dimension_entry=_frame(spark, "dimension_entry", DIMENSIONS),
               system_configuration=_frame(spark, "system_configuration", SETTINGS),
               **{name: _frame(spark, name, rows) for name, rows in tables.items()})
    out = process_log.process_request_log(t, tempfile.mkdtemp(prefix="lessonlake-log-") + "/run").collect()
    return {r.seq: r.reason or r.status for r in out}


def test_rentals_returns_and_stock_follow_call_order(spark):
    """A made-up log of few students and items, so that every command depends on many before it, against a serial loop."""
    draw = random.Random(11)
    people = [{"id": i, "personal_identity_number": f"p{i}", "student_id": i} for i in range(1, 6)]
    items = [{"id": i, "instrument_id": 101 + i % 2, "brand_id": 301} for i in range(1, 5)]
    stored = [{"id": 1, "student_id": 1, "rentable_instrument_id": 1, "time_of_rent": dt.datetime(2025, 1, 1)},
              {"id": 2, "student_id": 1, "rentable_instrument_id": 2, "time_of_rent": dt.datetime(2025, 1, 1)},
              {"id": 3, "student_id": 2, "rentable_instrument_id": 2, "time_of_rent": dt.datetime(2025, 1, 1)}]
    log = []
    for seq in range(1, 91):
        name = draw.choice(["flute", "guitar"])
        kind = draw.choices(["rent_instrument", "return_instrument", "add_rentable_instrument"], [6, 5, 0.4])[0]
        log.append({"seq": seq, "received_at": NOON + dt.timedelta(minutes=seq), "action": kind}
                   | {"rent_instrument": {"pin": f"p{draw.choice([1, 1, 2, 3, 4, 5])}", "instrument": name, "brand": "Brandx"},
                      "return_instrument": {"rental_id": draw.randrange(1, 4 + seq // 2)},
                      "add_rentable_instrument": {"instrument": name, "brand": "Brandx", "quantity": draw.randrange(3)}}[kind])

    pools = {101: 0, 102: 0}  # free items per instrument
    owner = {r["id"]: (r["student_id"], r["rentable_instrument_id"]) for r in stored}
    open_, next_item, new, want = set(owner), 5, 3, {}
    kind_of = {i["id"]: i["instrument_id"] for i in items}
    for i in kind_of:
        pools[kind_of[i]] += all(owner[r][1] != i for r in open_)
    free = {k: [i for i in kind_of if kind_of[i] == k and all(owner[r][1] != i for r in open_)] for k in pools}
    for c in log:
        if c["action"] == "add_rentable_instrument":
            for _ in range(c["quantity"]):
                k = {"flute": 101, "guitar": 102}[c["instrument"]]
                kind_of[next_item] = k
                free[k].append(next_item)
                next_item += 1
            want[c["seq"]] = "accepted"
        elif c["action"] == "return_instrument":
            r = c["rental_id"]
            want[c["seq"]] = "accepted" if r in open_ else "already_returned" if r in owner else "unknown_rental"
            if r in open_:
                open_.remove(r)
                item = owner[r][1]
                if all(owner[o][1] != item for o in open_):
                    free[kind_of[item]].append(item)
        else:
            new += 1
            student, k = int(c["pin"][1:]), {"flute": 101, "guitar": 102}[c["instrument"]]
            if sum(owner[o][0] == student for o in open_) >= 2:
                want[c["seq"]] = "quota"
            elif not free[k]:
                want[c["seq"]] = "stock"
            else:
                want[c["seq"]] = "accepted"
                owner[new] = (student, free[k].pop(0))
                open_.add(new)
    assert {"quota", "stock", "unknown_rental", "already_returned"} <= set(want.values())
    assert _run(spark, people, log, rentable_instrument=items, rentals=stored) == want


def test_skills_and_registrations_follow_call_order(spark):
    """A lesson needs a skill that was added before it; the first registration of an identity number wins."""
    teacher = {"id": 1, "personal_identity_number": "t", "first_name": "Ada", "last_name": "Teach", "instructor_id": 9,
               "instrument_ids": [101]}
    lesson = {"action": "add_group_lesson", "skill": "beginner", "min_students": 1, "max_students": 5}
    new = {"pin": "n", "first_name": "Bo", "last_name": "New", "street": "S", "zip": "1", "city": "C", "phone": "0",
           "email": "bo@example.invalid"}
    log = [lesson | {"seq": 1, "instrument": "guitar", "start_time": "2025-07-01 10:00", "end_time": "2025-07-01 11:00"},
           {"seq": 2, "action": "add_instructor_instruments", "first_name": "Ada", "last_name": "Teach", "instruments": ["guitar"]},
           lesson | {"seq": 3, "instrument": "guitar", "start_time": "2025-07-01 12:00", "end_time": "2025-07-01 13:00"},
           lesson | {"seq": 4, "instrument": "flute", "start_time": "2025-07-01 10:30", "end_time": "2025-07-01 11:00"},
           new | {"seq": 5, "action": "add_instructor"}, new | {"seq": 6, "action": "add_student"}]
    assert _run(spark, [teacher], log) == {1: "no_instructor", 2: "accepted", 3: "accepted", 4: "accepted", 5: "accepted",
                                           6: "duplicate_pin"}


def test_joins_of_the_log_run_send_only_small_tables_through_the_driver(spark, monkeypatch):
    """Two tables of 1.6 MB are joined by a broadcast before and after the run, but not within."""
    class Seen(Exception):
        pass

    def broadcast() -> bool:
        joined = spark.range(200_000).join(spark.range(200_000), "id")
        return "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()

    def job(t):
        raise Seen(broadcast())

    monkeypatch.setattr(process_log, "STEPS", [("add_stock", job)])
    assert broadcast()
    with pytest.raises(Seen) as seen:
        process_log.process_request_log(School(spark), "unused")
    assert seen.value.args == (False,) and broadcast()
