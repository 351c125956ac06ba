"""Physical plan checks: no Python in the hot path, pushed filters, no cartesian products."""

from __future__ import annotations

import pytest

from lessonlake.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["lesson_summary", "price_lessons", "lesson_price_history", "student_overlaps",
                                  "instructor_overlaps", "check_unique", "rental_charges", "ensemble_seats",
                                  "validate_request_log", "student_invoices"])
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    # Nested-loop joins appear only as crosses with a one-row side (settings, id bases, name sets).
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "BuildRight, Cross" in line, line


def test_time_range_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.lessons_for_year_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan


def test_pricing_is_not_shuffled_on_course_type(spark, sf0001):
    plan = _plan(jobs.price_lessons_job(spark, sf0001))
    assert "BroadcastHashJoin [course_type_id" in plan


def test_references_are_checked_in_one_shuffle(spark, sf0001):
    plan = _plan(jobs.check_foreign_keys_job(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
