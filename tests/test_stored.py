"""Stored outputs: reruns, partition replacement, incremental history and the resumable refresh."""

from __future__ import annotations

import datetime as dt
import tempfile
from lessonlake.plans import nightly
from lessonlake.sources.tables import School

AS_OF = dt.datetime(2025, 6, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_nightly_refresh_resumes(spark, sf0001):
    t = School.load(spark, sf0001)
    root = tempfile.mkdtemp(prefix="lessonlake-nightly-")
    first = {r.step: r.outcome for r in nightly.nightly_refresh(t, AS_OF, root).collect()}
    again = {r.step: r.outcome for r in nightly.nightly_refresh(t, AS_OF, root).collect()}
    assert set(first.values()) == {"ran"} and set(again.values()) == {"skipped"}
