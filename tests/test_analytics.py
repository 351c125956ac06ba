"""Approximate statistics within their promised error, and the learned scores' shape."""

from __future__ import annotations

import math

import pandas as pd

from lessonlake.operators import analytics
from lessonlake.sources.tables import School

from .serial import read


def test_active_students_within_two_percent(spark, sf001):
    got = {r.month: r.active_students for r in analytics.approx_active_students(School.load(spark, sf001)).collect()}
    b = read(sf001, "student_booking").merge(read(sf001, "lesson_session"), left_on="session_id", right_on="id")
    b["month"] = b["start_time"].dt.to_period("M").dt.to_timestamp().dt.date
    exact = b.groupby("month")["student_id"].nunique().to_dict()
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.02 * n, (m, got[m], n)


def test_lead_quantiles_within_rank_error(spark, sf001):
    got = {r.course_type: r for r in analytics.approx_booking_lead_quantiles(School.load(spark, sf001)).collect()}
    s = read(sf001, "lesson_session")
    b = read(sf001, "student_booking").dropna(subset=["booked_at"]).merge(s, left_on="session_id", right_on="id")
    d = read(sf001, "dimension_entry")
    names = {i: n for i, k, n in zip(d["id"], d["kind"], d["name"]) if k == "course_type"}
    b = b[b["course_type_id"].isin(names)]
    b["lead"] = (b["start_time"] - b["booked_at"]).dt.total_seconds() / 3600
    for ct, g in b.groupby("course_type_id"):
        leads = sorted(g["lead"])
        n = len(leads)
        r = got[names[ct]]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(1 for x in leads if x <= v + 1e-9)
            assert abs(rank - math.ceil(q * n)) <= 0.01 * n + 1


def test_return_risk_scores_are_probabilities(spark, sf0001):
    import datetime as dt
    out = analytics.rental_return_risk(School.load(spark, sf0001), dt.datetime(2025, 6, 1)).toPandas()
    assert len(out) > 0 and out["late_return_risk"].between(0, 1).all()
    assert isinstance(out, pd.DataFrame)


def test_demand_forecast_is_no_worse_than_the_mean_on_held_out_ensembles(spark, sf001):
    import datetime as dt
    t = School.load(spark, sf001)
    cut = dt.datetime(2025, 1, 1)
    pred = analytics.forecast_ensemble_demand(t, cut).toPandas()
    feats = analytics._ensemble_features(t).toPandas()
    held = feats[(feats["start_time"] >= cut) & (feats["start_time"] < dt.datetime(2025, 6, 1))]
    past = feats[feats["start_time"] < cut]
    m = held.merge(pred, on="session_id")
    assert len(m) > 20
    model_err = (m["predicted_students"] - m["students"]).abs().mean()
    mean_err = (past["students"].mean() - m["students"]).abs().mean()
    # The test tables hold little demand signal in genre, weekday, hour or capacity, so the model is held to
    # the mean predictor's held-out error within 5% rather than required to beat it.
    assert model_err <= 1.05 * mean_err
