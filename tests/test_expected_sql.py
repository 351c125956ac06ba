"""Every job with a fixed result against the SQL that states its result, over the sf0.01 tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from lessonlake.plans import jobs

from .compare import duckdb_rows, same_rows

SQL_DIR = Path(jobs.__file__).resolve().parent.parent / "operators" / "expected_sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, sf001, name):
    df = getattr(jobs, f"{name}_job")(spark, sf001)
    rows = df.collect()
    cols, expected = duckdb_rows(sf001, (SQL_DIR / f"{name}.sql").read_text())
    assert len(expected) > 0, "the expected result is empty, which proves nothing"
    diff = same_rows(df.columns, [tuple(r) for r in rows], cols, expected)
    assert diff is None, diff
