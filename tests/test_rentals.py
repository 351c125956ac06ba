"""Rental admission against a serial one-command-at-a-time loop, and the streaming admission against the batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lessonlake.operators.rentals import rent_instruments
from lessonlake.sources.tables import School
from lessonlake.streaming import commands

from .serial import serial_rentals


def _check_against_serial(spark, data_dir):
    res = rent_instruments(School.load(spark, data_dir))
    got = {r.seq: r for r in res.outcome.collect()}
    want, free = serial_rentals(data_dir)
    assert set(got) == set(want)
    used = set()
    for seq, (status, reason, sid, ins, br, t, lease) in want.items():
        r = got[seq]
        assert (r.status, r.reason, r.student_id, r.instrument_id, r.brand_id) == (status, reason, sid, ins, br), seq
        assert (r.time_of_rent, r.lease_end_time) == (t, lease), seq
        if status == "accepted":
            assert r.item_id in free[(ins, br)] and r.item_id not in used
            used.add(r.item_id)
        else:
            assert r.item_id is None
    return res


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_admission_equals_serial_loop(spark, data_root, folder):
    _check_against_serial(spark, os.path.join(data_root, folder))


def test_admission_on_odd_rows(spark, data_root):
    _check_against_serial(spark, os.path.join(data_root, "odd"))


def test_new_rentals_get_fresh_ids(spark, sf0001):
    t = School.load(spark, sf0001)
    new = rent_instruments(t).appended["rentals"]
    stored_max = t.rentals.agg(F.max("id")).first()[0]
    ids = [r.id for r in new.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > stored_max


def test_stream_admission_equals_batch(spark, sf0001):
    t = School.load(spark, sf0001)
    run = tempfile.mkdtemp(prefix="lessonlake-stream-")
    commands.start_rental_admission(t, sf0001, f"{run}/out", f"{run}/cp").awaitTermination()
    streamed = {r.seq: r for r in commands.flush_rental_admission(t, f"{run}/out").collect()}
    batch = {r.seq: r for r in rent_instruments(t).outcome.collect()}
    assert set(streamed) == set(batch)
    for seq, b in batch.items():
        s = streamed[seq]
        assert (s.status, s.reason, s.student_id, s.time_of_rent, s.lease_end_time) == \
            (b.status, b.reason, b.student_id, b.time_of_rent, b.lease_end_time)
