"""The nightly refresh: summary, price history, seat report and violations, resumable step by step.

Every step writes its output and then records itself in a step log under
the run folder. A restarted run reads the log and skips the steps already
recorded for the same ``as_of``, so a stop in the middle repeats at most the
step that was running, and that step's writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import School
from . import stored


def _done_steps(t: School, log_path: str, as_of) -> set[str]:
    try:
        log = t.spark.read.parquet(log_path).where(F.col("as_of") == str(as_of))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return set()
    return {r["step"] for r in log.select("step").distinct().collect()}


def nightly_refresh(t: School, as_of, root: str) -> DataFrame:
    """Run the refresh steps below ``root``; returns (step, as_of, outcome) with outcome ran or skipped."""
    log_path = f"{root}/_steps"
    done = _done_steps(t, log_path, as_of)
    steps = [
        ("lesson_summary", lambda: stored.store_lesson_summary(t, as_of, f"{root}/lesson_summary")),
        ("price_history", lambda: _history(t, as_of, f"{root}/price_history")),
        ("ensemble_seats", lambda: stored.store_ensemble_seats(t, as_of, f"{root}/ensemble_seats")),
        ("violations", lambda: stored.store_audit(t, f"{root}/violations")),
    ]
    outcome = []
    for name, run in steps:
        if name in done:
            outcome.append((name, str(as_of), "skipped"))
            continue
        run()
        t.spark.createDataFrame([(name, str(as_of))], "step string, as_of string").write.mode("append").parquet(
            log_path)
        outcome.append((name, str(as_of), "ran"))
    return t.spark.createDataFrame(outcome, "step string, as_of string, outcome string")


def _history(t: School, as_of, path: str) -> None:
    start = stored.high_water_mark(t.spark, path)
    if start is None or start < as_of:
        stored.append_price_history(t, start, as_of, path)
