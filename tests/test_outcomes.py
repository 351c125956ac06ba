"""Every command batch answers each command exactly once, whatever the outcome."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lessonlake.operators import ingest, rentals, scheduling
from lessonlake.sources.tables import School

JOBS = [
    ("add_student", ingest.add_students), ("add_instructor", ingest.add_instructors),
    ("add_instructor_instruments", ingest.add_instructor_instruments), ("link_contact", ingest.link_contacts),
    ("add_rental_price", ingest.add_rental_prices), ("add_rentable_instrument", ingest.add_stock),
    ("book_group_lesson", ingest.book_group_lessons), ("book_ensemble", ingest.book_ensembles),
    ("return_instrument", ingest.return_instruments), ("rent_instrument", rentals.rent_instruments),
    ("add_group_lesson", scheduling.schedule_group_lessons), ("add_ensemble", scheduling.schedule_ensembles),
    ("book_individual_lesson", scheduling.book_individual_lessons),
]


@pytest.mark.parametrize("action,job", JOBS, ids=[a for a, _ in JOBS])
def test_one_outcome_per_command(spark, sf0001, action, job):
    t = School.load(spark, sf0001)
    out = job(t).outcome
    want = t.request_log.where(F.col("action") == action).select("seq").distinct()
    assert out.count() == out.select("seq").distinct().count() == want.count()
    assert out.select("seq").exceptAll(want).count() == 0
    assert out.where(F.col("status").isin("accepted", "rejected", "unresolved")).count() == out.count()
    assert out.where((F.col("status") == "rejected") & F.col("reason").isNull()).count() == 0
