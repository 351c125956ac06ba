"""Instructor picks and lesson scheduling checked against their laws on the sf0.001 tables."""

from __future__ import annotations

import pandas as pd
import pytest

from lessonlake.operators import lookups, scheduling
from lessonlake.sources.tables import School

from .serial import read


def _intervals_overlap(a1, b1, a2, b2) -> bool:
    s1, e1 = min(a1, b1), max(a1, b1)
    s2, e2 = min(a2, b2), max(a2, b2)
    return s1 == s2 or (s1 < e2 and s2 < e1)


def _teachers(data_dir):
    p = read(data_dir, "person")
    p = p[p["instructor_id"].notna()]
    out = {}
    for iid, lst in zip(p["instructor_id"], p["instrument_ids"]):
        for x in (lst if lst is not None else []):
            out.setdefault(int(x), set()).add(int(iid))
    return out, set(int(i) for i in p["instructor_id"])


def _busy(data_dir):
    s = read(data_dir, "lesson_session")
    s = s[s["instructor_id"].notna()]
    out = {}
    for iid, a, b in zip(s["instructor_id"], s["start_time"], s["end_time"]):
        out.setdefault(int(iid), []).append((a, b))
    return out


def test_pick_qualified_free_instructor_laws(spark, sf0001):
    got = lookups.pick_qualified_free_instructor(School.load(spark, sf0001)).collect()
    teach, _ = _teachers(sf0001)
    busy = _busy(sf0001)
    assert got
    for r in got:
        if r.instrument_id is None or r.slot_start is None or r.slot_end is None:
            assert r.instructor_id is None
            continue
        free = [i for i in teach.get(r.instrument_id, set())
                if not any(_intervals_overlap(r.slot_start, r.slot_end, a, b) for a, b in busy.get(i, []))]
        if r.instructor_id is None:
            assert not free, r
        else:
            assert r.instructor_id in free, r


def test_pick_free_instructor_laws(spark, sf0001):
    got = lookups.pick_free_instructor(School.load(spark, sf0001)).collect()
    _, everyone = _teachers(sf0001)
    busy = _busy(sf0001)
    for r in got:
        if r.slot_start is None or r.slot_end is None:
            assert r.instructor_id is None
            continue
        free = [i for i in everyone
                if not any(_intervals_overlap(r.slot_start, r.slot_end, a, b) for a, b in busy.get(i, []))]
        assert (r.instructor_id is None) == (not free)
        if r.instructor_id is not None:
            assert r.instructor_id in free


def test_picks_are_stable_across_reruns(spark, sf0001):
    t = School.load(spark, sf0001)
    a = sorted(tuple(r) for r in lookups.pick_item_by_brand(t).collect())
    b = sorted(tuple(r) for r in lookups.pick_item_by_brand(School.load(spark, sf0001)).collect())
    assert a == b


def test_pick_item_laws(spark, sf0001):
    got = lookups.pick_item_by_brand(School.load(spark, sf0001)).collect()
    items = read(sf0001, "rentable_instrument")
    rentals = read(sf0001, "rentals")
    busy = set(rentals[rentals["return_time"].isna()]["rentable_instrument_id"])
    free = {}
    for i, ins, br in zip(items["id"], items["instrument_id"], items["brand_id"]):
        if i not in busy and not pd.isna(br):
            free.setdefault((int(ins), int(br)), set()).add(int(i))
    for r in got:
        pool = free.get((r.instrument_id, r.brand_id), set())
        assert (r.item_id is None) == (not pool)
        if r.item_id is not None:
            assert r.item_id in pool


@pytest.mark.parametrize("job", ["book_individual_lessons", "schedule_group_lessons", "schedule_ensembles"])
def test_scheduling_laws(spark, sf0001, job):
    res = getattr(scheduling, job)(School.load(spark, sf0001))
    out = res.outcome.collect()
    teach, everyone = _teachers(sf0001)
    busy = _busy(sf0001)
    reqs = {r["seq"]: r for r in read(sf0001, "request_log").drop_duplicates("seq").to_dict("records")}
    dims = read(sf0001, "dimension_entry")
    inst = {n: int(i) for i, k, n in zip(dims["id"], dims["kind"], dims["name"]) if k == "instrument"}
    accepted = [r for r in out if r.status == "accepted"]
    assert accepted
    for r in accepted:
        pool = everyone if job == "schedule_ensembles" else teach.get(inst[reqs[r.seq]["instrument"]], set())
        assert r.instructor_id in pool
        assert r.start_time < r.end_time
        assert not any(_intervals_overlap(r.start_time, r.end_time, a, b) for a, b in busy.get(r.instructor_id, []))
    for i, x in enumerate(accepted):
        for y in accepted[i + 1:]:
            if x.instructor_id == y.instructor_id:
                assert not _intervals_overlap(x.start_time, x.end_time, y.start_time, y.end_time)
    final_busy = {k: list(v) for k, v in busy.items()}
    for r in accepted:
        final_busy.setdefault(r.instructor_id, []).append((r.start_time, r.end_time))
    for r in out:
        if r.reason == "no_instructor":
            pool = everyone if job == "schedule_ensembles" else teach.get(inst[reqs[r.seq]["instrument"]], set())
            assert all(any(_intervals_overlap(r.start_time, r.end_time, a, b) for a, b in final_busy.get(i, []))
                       for i in pool)
    ids = [r.session_id for r in accepted]
    assert len(ids) == len(set(ids))
    assert len(res.appended["lesson_session"].collect()) == len(accepted)
