"""The timetable ahead: free time of instructors, and repairs of sessions that lack a usable instructor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.intervals import overlapping_pairs
from ..sources.storage import cut_lineage
from ..sources.tables import School
from .common import date_lit, ts_lit
from .ingest import WriteResult
from .lookups import all_instructors, teachers
from .scheduling import assign_instructors


def instructor_schedule_gaps(t: School, first_day=None, last_day=None) -> DataFrame:
    """Free time per instructor and day: the longest stretches in which none of their sessions runs.

    Days run from midnight to midnight, from ``first_day`` to ``last_day``
    inclusive (by default the whole span of the stored sessions). Sessions
    are cut at midnight, so the work of a busy instructor is spread over
    their days. A session without length still splits the stretch around it.
    """
    s = t.lesson_session.select("instructor_id", F.least("start_time", "end_time").alias("starts"),
                                F.greatest("start_time", "end_time").alias("ends"))
    span = s.agg(F.to_date(F.min("starts")).alias("first_day"), F.to_date(F.max("ends")).alias("last_day"))
    if first_day is not None:
        span = span.withColumn("first_day", date_lit(first_day))
    if last_day is not None:
        span = span.withColumn("last_day", date_lit(last_day))
    span = F.broadcast(span.where("first_day <= last_day"))
    people = all_instructors(t)

    midnight = F.col("day").cast("timestamp_ntz")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    days = people.crossJoin(span).select("instructor_id", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    edges = days.select("instructor_id", "day", F.explode(F.array(midnight, next_midnight)).alias("starts")).withColumn(
        "ends", F.col("starts"))
    taken = (s.join(people, "instructor_id", "left_semi").crossJoin(span)
             .withColumn("_from", F.greatest(F.to_date("starts"), "first_day"))
             .withColumn("_to", F.least(F.to_date("ends"), "last_day")).where("_from <= _to")
             .withColumn("day", F.explode(F.sequence("_from", "_to")))
             .select("instructor_id", "day", F.greatest("starts", midnight).alias("starts"),
                     F.least("ends", next_midnight).alias("ends")))
    before = (Window.partitionBy("instructor_id", "day").orderBy("starts", "ends")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (edges.unionByName(taken).withColumn("free_from", F.max("ends").over(before))
            .where(F.col("free_from") < F.col("starts"))
            .select("instructor_id", "day", "free_from", F.col("starts").alias("free_to")))


def _double_booked(t: School, upcoming: DataFrame) -> DataFrame:
    """(session_id) of upcoming sessions that overlap one their instructor holds already.

    Sessions keep their instructor by ascending id. Only pairs that overlap
    matter: in every round the sessions without an open earlier rival are
    kept and release their later rivals, until no pair is open.
    """
    earliest = upcoming.agg(F.min(F.least("start_time", "end_time"))).first()[0]
    if earliest is None:
        return upcoming.select(F.col("id").alias("session_id"))
    held = t.lesson_session.where((F.col("start_time") >= ts_lit(earliest)) | (F.col("end_time") >= ts_lit(earliest)))
    mine = upcoming.select("instructor_id", F.col("id").alias("session_id"), F.col("start_time").alias("l_start"),
                           F.col("end_time").alias("l_end"))
    others = held.join(upcoming.select("id", F.lit(True).alias("_open")), "id", "left").select(
        "instructor_id", F.col("id").alias("rival"), "_open", F.col("start_time").alias("r_start"),
        F.col("end_time").alias("r_end"))
    pairs = cut_lineage(overlapping_pairs(mine, others, ["instructor_id"])
                        .where(F.col("_open").isNull() | (F.col("rival") < F.col("session_id")))
                        .select("session_id", "rival", "_open"))
    released = pairs.where(F.col("_open").isNull()).select("session_id").distinct()
    found = released
    pairs = pairs.where("_open").select("session_id", "rival")
    while True:
        pairs = cut_lineage(pairs.join(released, "session_id", "left_anti")
                            .join(released.withColumnRenamed("session_id", "rival"), "rival", "left_anti"))
        if pairs.isEmpty():
            return found
        kept = pairs.select("rival").distinct().join(pairs.select(F.col("session_id").alias("rival")), "rival", "left_anti")
        released = cut_lineage(pairs.join(kept, "rival", "left_semi").select("session_id").distinct())
        found = found.unionByName(released)


def _qualified(t: School, needs: DataFrame) -> DataFrame:
    """(needs, instructor_id): who teaches all instruments of each distinct list; everyone for an empty list."""
    lists = needs.select("needs", "instruments").distinct()
    able = (lists.select("needs", F.size("instruments").alias("_n"), F.explode("instruments").alias("instrument_id"))
            .join(teachers(t), "instrument_id").groupBy("needs", "instructor_id", "_n").count()
            .where(F.col("count") == F.col("_n")).select("needs", "instructor_id"))
    return able.unionByName(all_instructors(t).select(F.lit("").alias("needs"), "instructor_id"))


def reassign_instructors(t: School, as_of) -> WriteResult:
    """Give upcoming sessions whose instructor is missing, unknown or double-booked a free, qualified one.

    The outcome has one row per session that lost its instructor, with the
    reason and the new instructor, NULL when everyone qualified is busy. The
    result's ``lesson_session`` is the whole repaired table.
    """
    known = all_instructors(t).withColumn("_known", F.lit(True))
    upcoming = cut_lineage(t.lesson_session.where(F.col("start_time") >= ts_lit(as_of)).join(known, "instructor_id", "left"))
    clash = _double_booked(t, upcoming.where("_known").drop("_known")).withColumn("_clash", F.lit(True))
    reason = (F.when(F.col("instructor_id").isNull(), "missing").when(F.col("_known").isNull(), "unknown")
              .when(F.col("_clash"), "overlap"))
    instruments = (t.lesson_detail.where(F.col("instrument_id").isNotNull()).groupBy(F.col("session_id").alias("id"))
                   .agg(F.sort_array(F.collect_set("instrument_id")).alias("instruments")))
    open_ = cut_lineage(upcoming.join(clash.withColumnRenamed("session_id", "id"), "id", "left")
                        .withColumn("reason", reason).where(F.col("reason").isNotNull())
                        .join(instruments, "id", "left")
                        .select(F.col("id").alias("seq"), "reason", F.col("instructor_id").alias("old_instructor_id"),
                                F.least("start_time", "end_time").alias("slot_start"),
                                F.greatest("start_time", "end_time").alias("slot_end"), "instruments",
                                F.coalesce(F.array_join(F.col("instruments").cast("array<string>"), ","), F.lit(""))
                                .alias("needs")))
    rest = t.lesson_session.join(open_.select(F.col("seq").alias("id")), "id", "left_anti")
    picked = assign_instructors(t.replace(lesson_session=rest), open_, _qualified(t, open_), "needs")
    changes = cut_lineage(open_.join(picked, "seq", "left").select(
        F.col("seq").alias("session_id"), "reason", "old_instructor_id",
        F.col("instructor_id").alias("new_instructor_id")))
    new = changes.select(F.col("session_id").alias("id"), F.col("new_instructor_id"), F.lit(True).alias("_changed"))
    repaired = t.lesson_session.join(new, "id", "left").withColumn(
        "instructor_id", F.when(F.col("_changed"), F.col("new_instructor_id")).otherwise(F.col("instructor_id")))
    return WriteResult(changes, tables={"lesson_session": repaired.select(*t.lesson_session.columns)})
