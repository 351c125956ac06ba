"""Free time, repaired timetables and the charges ledger, against plain loops and on small made-up rows."""

from __future__ import annotations

import datetime as dt

from lessonlake.operators import timetable
from lessonlake.sources import storage
from lessonlake.sources.tables import SCHEMAS, School

AS_OF = dt.datetime(2025, 6, 1)


def at(day, hour, minute=0):
    return dt.datetime(2025, 6, day, hour, minute)


def school(spark, **tables):
    """Tables of made-up rows, given as dictionaries of the columns that matter."""
    return School(spark, **{n: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[n].names) for r in rows], SCHEMAS[n])
                            for n, rows in tables.items()})


def meet(a, b):
    (s1, e1), (s2, e2) = sorted(a), sorted(b)
    return s1 == s2 or (s1 < e2 and s2 < e1)


def check_repair(t, as_of):
    """The outcome obeys the rules, and repairing the result again changes nothing."""
    people = {r.instructor_id: set(r.instrument_ids or []) for r in t.person.collect() if r.instructor_id is not None}
    needs = {}
    for r in t.lesson_detail.collect():
        if r.instrument_id is not None:
            needs.setdefault(r.session_id, set()).add(r.instrument_id)
    sessions = sorted(t.lesson_session.collect(), key=lambda r: r.id)
    held = {}
    for r in sessions:
        if r.start_time < as_of:
            held.setdefault(r.instructor_id, []).append((r.start_time, r.end_time))
    expected = {}
    for r in sessions:
        if r.start_time < as_of:
            continue
        slot = (r.start_time, r.end_time)
        if r.instructor_id is None:
            expected[r.id] = "missing"
        elif r.instructor_id not in people:
            expected[r.id] = "unknown"
        elif any(meet(slot, h) for h in held.get(r.instructor_id, [])):
            expected[r.id] = "overlap"
        else:
            held.setdefault(r.instructor_id, []).append(slot)
    res = timetable.reassign_instructors(t, as_of)
    out = res.outcome.collect()
    assert {r.session_id: r.reason for r in out} == expected and len(out) == len(expected)
    slots = {r.id: (r.start_time, r.end_time) for r in sessions}
    for r in out:
        if r.new_instructor_id is not None:
            assert needs.get(r.session_id, set()) <= people[r.new_instructor_id]
            assert not any(meet(slots[r.session_id], h) for h in held.get(r.new_instructor_id, []))
            held.setdefault(r.new_instructor_id, []).append(slots[r.session_id])
    left = {r.session_id for r in out if r.new_instructor_id is None}
    for i in left:
        assert all(any(meet(slots[i], h) for h in held.get(p, []))
                   for p, known in people.items() if needs.get(i, set()) <= known)
    table = storage.cut_lineage(res.tables["lesson_session"])
    assert table.count() == len(sessions)
    again = timetable.reassign_instructors(t.replace(lesson_session=table), as_of).outcome.collect()
    assert {r.session_id for r in again} == left and all(r.new_instructor_id is None for r in again)
    return out


def test_repaired_timetable_of_stored_sessions(spark, sf0001):
    assert check_repair(School.load(spark, sf0001), AS_OF)


def test_repaired_timetable_of_odd_sessions(spark):
    people = [{"id": i, "instructor_id": i, "instrument_ids": k} for i, k in ((1, [7]), (2, [7, 8]), (3, None))]
    times = [(1, at(2, 10), at(2, 12)), (1, at(2, 11), at(2, 13)), (1, at(2, 12), at(2, 14)), (None, at(2, 10), at(2, 10)),
             (9, at(2, 10), at(2, 10)), (2, at(2, 12), at(2, 9)), (None, at(2, 10), at(2, 11)), (None, at(2, 10), at(2, 11)),
             (1, dt.datetime(2025, 5, 31, 23), at(1, 2)), (1, at(1, 1), at(1, 3))]
    sessions = [{"id": i, "instructor_id": p, "start_time": s, "end_time": e} for i, (p, s, e) in enumerate(times, 1)]
    details = [{"id": i, "session_id": s, "instrument_id": k}
               for i, (s, k) in enumerate([(2, 7), (4, 7), (4, 8), (5, None), (7, 8), (8, 7), (10, 8)], 1)]
    out = check_repair(school(spark, person=people, lesson_session=sessions, lesson_detail=details), AS_OF)
    assert {r.reason for r in out} == {"missing", "unknown", "overlap"}


def test_no_upcoming_sessions_need_no_repair(spark):
    assert timetable.reassign_instructors(school(spark, lesson_session=[]), AS_OF).outcome.count() == 0


def test_gaps_split_at_moments_and_midnight(spark):
    people = [{"id": 1, "instructor_id": 1}, {"id": 2, "instructor_id": 2}]
    times = [(1, at(2, 10), at(2, 12)), (1, at(2, 12), at(2, 13)), (1, at(2, 11), at(2, 10, 30)), (1, at(2, 15), at(2, 15)),
             (1, at(2, 22), at(4, 0)), (5, at(2, 1), at(2, 2)), (None, at(2, 3), at(2, 4))]
    t = school(spark, person=people, lesson_session=[
        {"id": i, "instructor_id": p, "start_time": s, "end_time": e} for i, (p, s, e) in enumerate(times, 1)])
    rows = {(r.instructor_id, r.free_from, r.free_to) for r in timetable.instructor_schedule_gaps(t).collect()}
    whole = {(at(d, 0), at(d + 1, 0)) for d in (2, 3, 4)}
    assert rows == {(1, at(2, 0), at(2, 10)), (1, at(2, 13), at(2, 15)), (1, at(2, 15), at(2, 22)), (1, at(4, 0), at(5, 0)),
                    *((2, a, b) for a, b in whole)}
    assert timetable.instructor_schedule_gaps(t, at(3, 0), at(2, 0)).count() == 0
    assert timetable.instructor_schedule_gaps(t, at(9, 0), at(10, 0)).count() == 4
