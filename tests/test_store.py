"""Stored tables that grow: a repeated run adds nothing, new commands are taken once, replaced tables are kept whole."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lessonlake.operators import ingest
from lessonlake.plans.store import Store


def _store(spark, folder):
    return Store(spark, folder, tempfile.mkdtemp(prefix="lessonlake-store-") + "/store")


def test_commands_are_applied_once(spark, sf0001):
    store = _store(spark, sf0001)
    before = store.school().person.count()
    first = store.apply("add_students", ingest.add_students)
    added = first.where("status = 'accepted'").count()
    assert added > 0 and store.school().person.count() == before + added
    assert store.apply("add_students", ingest.add_students).count() == 0
    people = store.school().person
    assert people.count() == before + added and people.select("id").distinct().count() == people.select("id").count()

    returned = store.apply("return_instruments", ingest.return_instruments).where("status = 'accepted'").count()
    still_open = store.school().rentals.where("return_time is null").count()
    assert store.apply("return_instruments", ingest.return_instruments).count() == 0 < returned
    assert store.school().rentals.where("return_time is null").count() == still_open


def test_siblings_of_new_students_only(spark, sf0001):
    store = _store(spark, sf0001)
    assert store.discover_siblings().count() > 0
    assert store.discover_siblings().count() == 0
    store.apply("add_students", ingest.add_students)
    # A made-up newcomer joins a household on file.
    old = store.school().person.where("student_id is not null and last_name is not null and street is not null and "
                                      "zip is not null and city is not null").limit(1)
    new = old.withColumns({"id": F.lit(10**12), "student_id": F.lit(10**12)})
    store.apply("move_in", lambda t: ingest.WriteResult(new.select("id"), appended={"person": new}))
    want = ingest.discover_siblings(store.school()).outcome.collect()
    found = store.discover_siblings().collect()
    assert sorted(found) == sorted(want) and any(r.sibling_2 == 10**12 for r in found)
    assert ingest.discover_siblings(store.school()).outcome.count() == 0
