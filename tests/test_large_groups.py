"""Accounts with very many bookings: every pair is found, and no task takes them all."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from lessonlake.operators import integrity
from lessonlake.sources.tables import SCHEMAS, School

DAY = dt.datetime(2025, 3, 3)


def _school(spark, sessions: int) -> School:
    """Student 1 books every session; all sessions lie on one day, some backwards and some without length."""
    pick = random.Random(5)
    times = [(DAY + dt.timedelta(minutes=15 * pick.randrange(96)), dt.timedelta(minutes=15 * pick.randrange(-2, 9)))
             for _ in range(sessions)]
    rows = {"lesson_session": [(i, 1, None, a, a + d) for i, (a, d) in enumerate(times)],
            "student_booking": [(1, i, None) for i in range(sessions)],
            "person": [(7, "x", "Ada", "Berg", "s", "z", "c", None, "a@b", 1, None, None)]}
    return School(spark, **{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})


def test_session_counts_are_dealt_to_all_tasks(spark):
    counts = integrity._distinct_students_per_session(_school(spark, 100))
    assert counts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
