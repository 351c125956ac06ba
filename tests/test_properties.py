"""Properties: the time-text rule against Python's calendar, and results that ignore partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lessonlake.functions.expressions import parse_time_text
from lessonlake.operators import integrity, reports
from lessonlake.operators.rentals import rent_instruments
from lessonlake.sources.tables import TABLE_NAMES, School


def _python_rule(text):
    if text is None:
        return None
    s = text.strip(" ")
    import re
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?", s):
        return None
    try:
        fmt = "%Y-%m-%d %H:%M:%S" if len(s) == 19 else "%Y-%m-%d %H:%M"
        return dt.datetime.strptime(s.replace("T", " "), fmt)
    except ValueError:
        return None


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
texts = st.builds(lambda y, mo, d, sep, h, mi, sec, pad: f"{pad}{y:04d}-{mo}-{d}{sep}{h}:{mi}{sec}{pad}",
                  st.integers(min_value=1, max_value=9999), digits, digits, st.sampled_from([" ", "T", "/"]),
                  digits, digits, st.one_of(st.just(""), digits.map(lambda s: ":" + s)),
                  st.sampled_from(["", " ", "  "]))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_time_text_matches_python_calendar(spark, batch):
    df = spark.createDataFrame([(x,) for x in batch], "t string")
    got = [r.v for r in df.select(parse_time_text("t").alias("v")).collect()]
    assert got == [_python_rule(x) for x in batch]


def _repartitioned(spark, data_dir, n):
    base = School.load(spark, data_dir)
    return School(spark, **{name: base.table(name).repartition(n) for name in TABLE_NAMES})


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    one = _repartitioned(spark, sf0001, 1)
    many = _repartitioned(spark, sf0001, 7)
    as_of = dt.datetime(2025, 6, 1)
    for job in (lambda t: reports.lesson_summary(t, as_of), integrity.student_overlaps, integrity.check_unique,
                lambda t: rent_instruments(t).outcome.drop("item_id")):
        a = sorted(tuple(r) for r in job(one).collect())
        b = sorted(tuple(r) for r in job(many).collect())
        assert a == b
