"""Household matching and sibling histograms on invented households (all names made up for the test)."""

from __future__ import annotations

from lessonlake.operators import ingest, reports
from lessonlake.sources.tables import SCHEMAS, School


def _people(sizes):
    rows, sid = [], 0
    for h, n in enumerate(sizes):
        for _ in range(n):
            sid += 1
            rows.append((sid, f"19900101-{sid:04d}", f"Kim{sid}", f"Family{h}", f"Street {h}", f"{h:05d}", "Town",
                         None, None, sid, None, None))
    return rows


def test_household_pairs_and_histograms(spark):
    # 27 students: four households of 1, seven of 2, one of 3 and one of 6.
    sizes = [1] * 4 + [2] * 7 + [3] + [6]
    person = spark.createDataFrame(_people(sizes), SCHEMAS["person"])
    t = School(spark, person=person, sibling=spark.createDataFrame([], SCHEMAS["sibling"]))
    pairs = ingest.discover_siblings(t).outcome
    assert pairs.count() == 25
    t2 = t.replace(sibling=pairs)
    hist = [tuple(r) for r in reports.sibling_histogram(t2).collect()]
    assert hist == [(0, 4), (1, 14), (2, 3), (5, 6)]
    zero = [tuple(r) for r in reports.sibling_histogram_with_zero(t2).collect()]
    assert zero == [(0, 4), (1, 14), (2, 3), (5, 6)]
    sizes_df = {r.last_name: (r.students, r.pairs, r.oversized) for r in ingest.household_sizes(t, 5).collect()}
    assert sizes_df["Family12"] == (6, 15, True) and sizes_df["Family11"] == (3, 3, False)


def test_case_and_blanks_split_households(spark):
    rows = _people([2])
    rows[1] = rows[1][:3] + ("family0",) + rows[1][4:]
    person = spark.createDataFrame(rows, SCHEMAS["person"])
    t = School(spark, person=person, sibling=spark.createDataFrame([], SCHEMAS["sibling"]))
    assert ingest.discover_siblings(t).outcome.count() == 0
