"""Activity, workload and seat-availability reports.

Every report is a lazy DataFrame over the session, detail and booking
tables. Time bounds are half-open ranges on the bare timestamp columns, so
they reach the Parquet scan as pushed filters; aggregation is partial
(map-side) before the shuffle on the grouping key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import School
from .common import dimension, ts_lit

COURSE_TYPES = ("individual", "group", "ensemble")


def _typed_sessions(t: School, lo=None, hi=None) -> DataFrame:
    s = t.lesson_session.select("id", "course_type_id", "start_time")
    if lo is not None:
        s = s.where(F.col("start_time") >= ts_lit(lo))
    if hi is not None:
        s = s.where(F.col("start_time") < ts_lit(hi))
    ct = dimension(t, "course_type", "course_type_id", "course_type")
    return s.join(ct, "course_type_id", "inner")


def _month_counts(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(F.col("course_type") == n, 1)).alias(n) for n in COURSE_TYPES])


def lesson_summary(t: School, as_of) -> DataFrame:
    """Sessions started strictly before ``as_of`` per calendar (year, month), in total and per course type.

    Sessions whose course type is not a known course type are left out;
    months without sessions are absent.
    """
    s = _typed_sessions(t, hi=as_of)
    g = _month_counts(s.withColumn("year", F.year("start_time")).withColumn("m", F.month("start_time")),
                      ["year", "m"])
    return (g.orderBy("year", "m")
            .select("year", F.date_format(F.make_date("year", "m", F.lit(1)), "MMM").alias("month"),
                    "total", *COURSE_TYPES))


def lessons_for_year(t: School, year: int, as_of) -> DataFrame:
    """Monthly lesson counts of one calendar year for sessions started before ``as_of``, in calendar order."""
    s = _typed_sessions(t, lo=dt.datetime(year, 1, 1), hi=dt.datetime(year + 1, 1, 1))
    s = s.where(F.col("start_time") < ts_lit(as_of))
    g = _month_counts(s.withColumn("m", F.month("start_time")), ["m"])
    return (g.orderBy("m")
            .select(F.date_format(F.make_date(F.lit(year), "m", F.lit(1)), "MMM").alias("month"),
                    "total", *COURSE_TYPES))


def summary_rows(t: School, as_of) -> DataFrame:
    """The monthly summary in its stored form: surrogate id ``year*100 + month`` and INT counts."""
    s = _typed_sessions(t, hi=as_of)
    g = _month_counts(s.withColumn("year", F.year("start_time")).withColumn("m", F.month("start_time")),
                      ["year", "m"])
    return g.select(
        (F.col("year") * 100 + F.col("m")).cast("int").alias("id"),
        F.col("year").cast("int").alias("year"),
        F.date_format(F.make_date("year", "m", F.lit(1)), "MMM").alias("month"),
        *[F.col(c).cast("int").alias(c) for c in ("total",) + COURSE_TYPES])


def lessons_by_subtype(t: School, year: int) -> DataFrame:
    """Per month number of one year: sessions and their lesson subtype rows, future sessions included.

    The year's detail rows are counted per session first (one shuffle on ``session_id``),
    then each session contributes the product of its subtype counts, which
    is what chained left joins to the three subtype tables would give.
    """
    s = t.lesson_session.where(
        (F.col("start_time") >= ts_lit(dt.datetime(year, 1, 1)))
        & (F.col("start_time") < ts_lit(dt.datetime(year + 1, 1, 1)))).select("id", "start_time")
    d = (t.lesson_detail.select(F.col("session_id").alias("id"), "kind").join(s.select("id"), "id", "left_semi")
         .groupBy("id").agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in COURSE_TYPES]))
    j = s.join(d, "id", "left").na.fill(0, list(COURSE_TYPES))
    mi, mg, me = (F.greatest(F.col(k), F.lit(1)) for k in COURSE_TYPES)
    j = j.select(F.month("start_time").alias("month"),
                 (mi * mg * me).alias("total"),
                 (F.col("individual") * mg * me).alias("individual_lessons"),
                 (mi * F.col("group") * me).alias("group_lessons"),
                 (mi * mg * F.col("ensemble")).alias("ensembles"))
    return (j.groupBy("month").agg(*[F.sum(c).cast("long").alias(c) for c in
                                     ("total", "individual_lessons", "group_lessons", "ensembles")])
            .orderBy("month"))


def _sibling_appearances(t: School) -> DataFrame:
    """One row per id appearance in the sibling table (both columns), as counted per id."""
    return (t.sibling.select(F.explode(F.array("sibling_1", "sibling_2")).alias("student_id"))
            .where(F.col("student_id").isNotNull())
            .groupBy("student_id").agg(F.count(F.lit(1)).alias("nr_siblings")))


def sibling_histogram(t: School) -> DataFrame:
    """Number of students per number of sibling rows naming them; zero included when it occurs."""
    students = t.person.where(F.col("student_id").isNotNull()).select("student_id").distinct()
    per = students.join(_sibling_appearances(t), "student_id", "left").select(
        F.coalesce("nr_siblings", F.lit(0)).cast("long").alias("nr_siblings"))
    return per.groupBy("nr_siblings").agg(F.count(F.lit(1)).alias("students")).orderBy("nr_siblings")


def sibling_histogram_with_zero(t: School) -> DataFrame:
    """Histogram over ids in the sibling table plus an always-present zero row of students without siblings."""
    app = _sibling_appearances(t)
    hist = app.groupBy("nr_siblings").agg(F.count(F.lit(1)).alias("students"))
    students = t.person.where(F.col("student_id").isNotNull()).select("student_id").distinct()
    zero = (students.join(app, "student_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("students"))
            .select(F.lit(0).cast("long").alias("nr_siblings"), "students"))
    return hist.select(F.col("nr_siblings").cast("long"), "students").unionByName(zero).orderBy("nr_siblings")


def _instructor_names(t: School) -> DataFrame:
    return (t.person.where(F.col("instructor_id").isNotNull())
            .select("instructor_id", "first_name", "last_name").distinct())


def instructor_workload(t: School, threshold: int, as_of) -> DataFrame:
    """Instructors with strictly more than ``threshold`` sessions in the calendar month of ``as_of``.

    The whole month counts, later days included. Busiest first.
    """
    a = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    lo = dt.datetime(a.year, a.month, 1)
    hi = dt.datetime(a.year + (a.month == 12), a.month % 12 + 1, 1)
    c = (t.lesson_session
         .where((F.col("start_time") >= ts_lit(lo)) & (F.col("start_time") < ts_lit(hi))
                & F.col("instructor_id").isNotNull())
         .groupBy("instructor_id").agg(F.count(F.lit(1)).alias("nr_of_lessons"))
         .where(F.col("nr_of_lessons") > threshold))
    return (c.join(_instructor_names(t), "instructor_id", "inner")
            .select("instructor_id", "first_name", "last_name", "nr_of_lessons")
            .orderBy(F.desc("nr_of_lessons"), "instructor_id", "first_name", "last_name"))


def instructor_lessons_since(t: School, since) -> DataFrame:
    """Sessions per instructor from midnight of the first day of ``since``'s month, future ones included."""
    a = since if isinstance(since, dt.datetime) else dt.datetime.fromisoformat(str(since))
    lo = dt.datetime(a.year, a.month, 1)
    c = (t.lesson_session
         .where((F.col("start_time") >= ts_lit(lo)) & F.col("instructor_id").isNotNull())
         .groupBy("instructor_id").agg(F.count(F.lit(1)).alias("given_lessons")))
    return (c.join(_instructor_names(t), "instructor_id", "inner")
            .select("instructor_id", "first_name", "last_name", "given_lessons")
            .orderBy(F.desc("given_lessons"), "instructor_id", "first_name", "last_name"))


def _week_ensembles(t: School, as_of) -> DataFrame:
    a = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    today = dt.datetime(a.year, a.month, a.day)
    s = t.lesson_session.where(
        (F.col("start_time") >= ts_lit(today))
        & (F.col("start_time") < ts_lit(today + dt.timedelta(days=7)))).select(
        F.col("id").alias("session_id"), "start_time")
    d = (t.lesson_detail.where(F.col("kind") == "ensemble")
         .select("session_id", "genre_id", "max_nr_of_students"))
    g = dimension(t, "genre", "genre_id", "genre")
    rows = s.join(d, "session_id", "inner").join(g, "genre_id", "inner")
    # Bookings only of the week's sessions: a semi join keeps the shuffle to the few matching rows.
    b = (t.student_booking.select("session_id")
         .join(s.select("session_id"), "session_id", "left_semi")
         .groupBy("session_id").agg(F.count(F.lit(1)).alias("booked")))
    return rows.join(b, "session_id", "left").na.fill(0, ["booked"])


def seat_counts(t: School, as_of, per_session: bool = False) -> DataFrame:
    """Free seats of the week's ensembles grouped by (start, genre, capacity), or per session."""
    rows = _week_ensembles(t, as_of)
    keys = ["start_time", "genre", "max_nr_of_students"] + (["session_id"] if per_session else [])
    g = rows.groupBy(*keys).agg(F.sum("booked").alias("booked"))
    return g.withColumn("free_seats", (F.col("max_nr_of_students") - F.col("booked")).cast("long"))


def ensemble_seats(t: School, as_of, per_session: bool = False) -> DataFrame:
    """Ensembles in the seven days from ``as_of``'s midnight with their free seats in three labels.

    Simultaneous ensembles of one genre and capacity merge into one row, as
    in the original report; ``per_session=True`` keeps them apart.
    """
    g = seat_counts(t, as_of, per_session)
    label = (F.when(F.col("free_seats") == 0, "No Seats")
             .when(F.col("free_seats").isin(1, 2), "1 or 2 Seats").otherwise("Many Seats"))
    extra = ["session_id"] if per_session else []
    return (g.select(F.date_format("start_time", "EEE").alias("day"), "start_time", "genre",
                     "max_nr_of_students", "free_seats", label.alias("availability"), *extra)
            .orderBy("genre", "start_time", "max_nr_of_students"))


def ensemble_seats_long(t: School, as_of) -> DataFrame:
    """The week-ahead seat report with full weekday names padded to nine characters and the long labels."""
    g = seat_counts(t, as_of)
    label = (F.when(F.col("free_seats") == 0, "No seats")
             .when(F.col("free_seats").isin(1, 2), "1-2 Seats Left").otherwise("Many seats"))
    return (g.select(F.rpad(F.date_format("start_time", "EEEE"), 9, " ").alias("day_of_week"), "start_time",
                     "genre", "max_nr_of_students", "free_seats", label.alias("availability"))
            .orderBy("genre", "start_time", "max_nr_of_students"))


def ensemble_fill_rates(t: School, as_of) -> DataFrame:
    """How full the ensembles of each genre were per calendar month, for sessions started before ``as_of``.

    ensembles counts the ensemble detail rows of the month's sessions, seats
    sums their capacities, booked sums the distinct students booked on
    each, and fill_rate is booked over seats (NULL without seats).
    """
    s = t.lesson_session.where(F.col("start_time") < ts_lit(as_of)).select(F.col("id").alias("session_id"),
                                                                          "start_time")
    d = t.lesson_detail.where(F.col("kind") == "ensemble").select("session_id", "genre_id", "max_nr_of_students")
    g = dimension(t, "genre", "genre_id", "genre")
    rows = s.join(d, "session_id").join(g, "genre_id")
    b = (t.student_booking.select("session_id", "student_id").distinct()
         .groupBy("session_id").agg(F.count(F.lit(1)).alias("_booked")))
    rows = rows.join(b, "session_id", "left")
    out = rows.groupBy("genre", F.trunc(F.to_date("start_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ensembles"), F.coalesce(F.sum("max_nr_of_students"), F.lit(0)).cast("long")
        .alias("seats"), F.coalesce(F.sum("_booked"), F.lit(0)).cast("long").alias("booked"))
    return out.withColumn("fill_rate", F.when(F.col("seats") > 0, F.col("booked") / F.col("seats"))).orderBy(
        "genre", "month")


def student_retention(t: School, as_of) -> DataFrame:
    """Of the students who began in the same month, how many were active that many months later.

    A student is active in a month with a booked session started before
    ``as_of``. The months of a student are gathered by one shuffle on the
    student, partial sets first, so a shared account with very many bookings
    adds one small set per task.
    """
    s = t.lesson_session.where(F.col("start_time") < ts_lit(as_of)).select(
        F.col("id").alias("session_id"), F.trunc(F.to_date("start_time"), "month").alias("month"))
    months = (t.student_booking.select("student_id", "session_id").join(s, "session_id")
              .groupBy("student_id").agg(F.collect_set("month").alias("months")))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_students"))
    begun = F.max(F.when(F.col("months_later") == 0, F.col("active_students"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", begun)
