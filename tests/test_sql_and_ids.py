"""The SQL surface against the DataFrame reports, and planned ids against the stored ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lessonlake.plans import jobs
from lessonlake.operators import ingest, reports
from lessonlake.plans import sql_surface
from lessonlake.sources.tables import School

AS_OF = dt.datetime(2025, 6, 1)


def test_sql_surface_equals_dataframe_reports(spark, sf0001):
    t = School.load(spark, sf0001)
    names = sql_surface.register_school_sql(t, AS_OF)
    assert {"lessons_for_year", "instructor_workload", "sibling_histogram", "student_id_by_identity"} <= set(names)
    via_sql = [tuple(r) for r in spark.sql("SELECT * FROM lessons_for_year(2024, TIMESTAMP_NTZ '2025-06-01 00:00:00')")
               .collect()]
    assert via_sql == [tuple(r) for r in reports.lessons_for_year(t, 2024, AS_OF).collect()]
    w_sql = [tuple(r) for r in spark.sql("SELECT * FROM instructor_workload(2, TIMESTAMP_NTZ '2025-06-01 00:00:00')")
             .collect()]
    assert sorted(w_sql) == sorted(tuple(r) for r in reports.instructor_workload(t, 2, AS_OF).collect())
    h_sql = [tuple(r) for r in spark.sql("SELECT * FROM sibling_histogram()").collect()]
    assert h_sql == [tuple(r) for r in reports.sibling_histogram(t).collect()]
    one = t.person.where(F.col("student_id").isNotNull()).first()
    got = spark.sql(f"SELECT student_id_by_identity('{one.personal_identity_number}') AS s").first().s
    assert got in (one.student_id, None)


def test_planned_ids_never_collide(spark, sf0001):
    t = School.load(spark, sf0001)
    ids = ingest.planned_ids(t).collect()
    by_target = {}
    for r in ids:
        by_target.setdefault((r.table, r.column), []).append((r.seq, r.id))
    for (table, column), rows in by_target.items():
        values = [i for _, i in rows]
        assert len(values) == len(set(values))
        stored_max = t.table(table).agg(F.max(column)).first()[0] or 0
        assert min(values) > stored_max
        assert [i for _, i in sorted(rows)] == sorted(values)   # consecutive in seq order
    # A registration gets a person id and a student id; both follow the command order.
    person = dict(by_target[("person", "id")])
    student = dict(by_target[("person", "student_id")])
    seqs = sorted(student)
    assert all(s in person for s in seqs)
    assert [person[s] for s in seqs] == sorted(person[s] for s in seqs)
    # A new session and its detail row share the rank of the command that makes them.
    session = dict(by_target[("lesson_session", "id")])
    detail = dict(by_target[("lesson_detail", "id")])
    base_s, base_d = min(session.values()), min(detail.values())
    assert all(session[q] - base_s == detail[q] - base_d for q in session)


def test_superseded_price_list_has_distinct_ids(spark, sf001):
    prices = jobs.supersede_prices_job(spark, sf001)
    assert prices.count() == prices.select("id").distinct().count()


def test_stock_commands_get_an_id_per_item(spark, sf001):
    stock = jobs.assign_ids_job(spark, sf001).where("table = 'rentable_instrument'")
    log = School.load(spark, sf001).request_log.where("action = 'add_rentable_instrument' and quantity > 0")
    wanted = log.dropDuplicates(["seq"]).groupBy().sum("quantity").first()[0]
    assert stock.count() == stock.select("id").distinct().count() == wanted
