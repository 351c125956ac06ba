"""Lesson booking and scheduling with instructor assignment.

Commands of one batch compete for instructors. The assignment runs in
rounds: every pending command proposes the instructor its seeded hash
prefers among those still free for its slot (stored sessions and the
sessions accepted in earlier rounds count as busy). Of each instructor's
proposals a largest set without overlaps is accepted: always the slot that
ends first among those still possible. That choice is a chain of slots, which
is followed by pointer jumping, so its length costs only its logarithm in
steps. A command is refused ``no_instructor`` only when every qualified
instructor is busy in its slot. Rounds go on until every command is decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import parse_time_text
from ..functions.intervals import hour_bucket
from ..functions.positions import earlier
from ..sources.storage import cut_lineage
from ..sources.tables import School
from .common import CREATED, dimension, requests, resolve_names_with
from .ingest import WriteResult, assign_ids
from .lookups import (all_instructors, busy_intervals, numbered_pool, pick_from_pool, resolve_student_by_pin,
                      teachers)

SCHEDULE_COLUMNS = ["seq", "status", "reason", "session_id", "instructor_id", "start_time", "end_time"]


def _first_to_end(picks: DataFrame) -> DataFrame:
    """(seq) of the slots of each instructor that are taken by always choosing the next one to end.

    ``picks`` has seq, instructor_id, slot_start and slot_end. A slot's
    successor is the first to end among those that start after it; following
    the successors from the first slot of all gives the choice. The distance
    followed doubles with each step.
    """
    lo, hi = F.least("slot_start", "slot_end"), F.greatest("slot_start", "slot_end")
    slots = picks.select("seq", "instructor_id", lo.alias("lo"), hi.alias("hi"))
    # Walking back in time, a slot's successor is the first to end so far. A slot without length also excludes
    # those that start with it, so it looks (0) before they are added (1); all others look afterwards (2).
    added = slots.select("instructor_id", F.col("lo").alias("at"), F.lit(1).alias("turn"), F.lit(None).cast("long").alias("seq"),
                         F.struct("hi", "lo", F.col("seq").alias("next")).alias("slot"))
    looks = slots.select("instructor_id", F.col("hi").alias("at"), F.when(F.col("lo") == F.col("hi"), 0).otherwise(2)
                         .alias("turn"), "seq", F.lit(None).cast(added.schema["slot"].dataType).alias("slot"))
    both = added.unionByName(looks).withColumn("back", -hour_bucket("at", 1))
    found = earlier(both, ["instructor_id"], ["back", F.desc("at"), "turn", "seq"], {"first": (F.min, "slot")}, 24 * 7)
    hops = cut_lineage(found.where(F.col("seq").isNotNull() & F.col("first").isNotNull())
                       .select("seq", F.col("first.next").alias("next")))
    taken = cut_lineage(slots.groupBy("instructor_id").agg(F.min(F.struct("hi", "lo", "seq")).alias("_s"))
                        .select(F.col("_s.seq").alias("seq")))
    while True:
        further = cut_lineage(taken.join(hops, "seq").select(F.col("next").alias("seq")))
        if further.isEmpty():
            return taken
        taken = taken.unionByName(further)
        hops = cut_lineage(hops.join(hops.toDF("next", "_after"), "next").select("seq", F.col("_after").alias("next")))


def assign_instructors(t: School, reqs: DataFrame, pool: DataFrame, key: str) -> DataFrame:
    """Assign non-overlapping instructors to (seq, key, slot_start, slot_end) commands.

    Returns (seq, instructor_id, outcome) with outcome ``accepted`` or
    ``no_instructor``. Every round accepts a slot of each instructor that was
    picked, so the rounds end with all commands decided.
    """
    pending = cut_lineage(reqs.select("seq", key, "slot_start", "slot_end"))
    busy = cut_lineage(busy_intervals(t, pending))
    numbered = cut_lineage(numbered_pool(pool, [key], "instructor_id"))
    accepted = t.spark.createDataFrame([], "seq long, instructor_id long, slot_start timestamp_ntz, "
                                           "slot_end timestamp_ntz")
    refused = t.spark.createDataFrame([], "seq long")
    while not pending.isEmpty():
        busy_all = busy.unionByName(accepted.select("instructor_id", F.col("slot_start").alias("b_start"),
                                                    F.col("slot_end").alias("b_end")))
        picks = cut_lineage(pick_from_pool(pending, pool, [key], "instructor_id", "instructor_id", busy=busy_all,
                                           numbered=numbered))
        refused = refused.unionByName(picks.where(F.col("instructor_id").isNull()).select("seq"))
        picks = picks.where(F.col("instructor_id").isNotNull())
        chosen = _first_to_end(picks)
        accepted = accepted.unionByName(picks.join(chosen, "seq", "left_semi").select(accepted.columns))
        pending = cut_lineage(picks.join(chosen, "seq", "left_anti").select(pending.columns))
    return (accepted.select("seq", "instructor_id", F.lit("accepted").alias("outcome"))
            .unionByName(refused.select("seq", F.lit(None).cast("long").alias("instructor_id"),
                                        F.lit("no_instructor").alias("outcome"))))


def _course_type_id(t: School, name: str) -> DataFrame:
    return dimension(t, "course_type", "course_type_id", "_n").where(F.col("_n") == name).select("course_type_id")


def _schedule(t: School, action: str, kind: str, checks, pool: DataFrame, key: str,
              with_student: bool) -> WriteResult:
    r = requests(t, action)
    if with_student:
        students = t.person.where(F.col("student_id").isNotNull())
        r = resolve_student_by_pin(t.replace(person=students), r).drop("status")
    r = resolve_names_with(t, r, [("instrument", "instrument", "instrument_id"),
                                  ("skill", "skill_level", "skill_level_id"), ("genre", "genre", "genre_id")])
    r = (r.withColumn("slot_start", parse_time_text("start_time")).withColumn("slot_end", parse_time_text("end_time"))
         .withColumn("_key", F.lit(0)))
    pre = None
    for cond, reason in checks:
        pre = F.when(cond, F.lit(reason)) if pre is None else pre.when(cond, F.lit(reason))
    r = cut_lineage(r.withColumn("_pre", pre))
    valid = r.where(F.col("_pre").isNull())
    assigned = assign_instructors(t, valid, pool, key)
    r = r.join(assigned, "seq", "left")
    reason = F.coalesce("_pre", F.when(F.col("outcome") == "no_instructor", F.lit("no_instructor")))
    status = F.when(F.col("outcome") == "accepted", "accepted").otherwise("rejected")
    r = r.withColumn("status", status).withColumn("reason", reason)
    ids = assign_ids(r.where(F.col("status") == "accepted").select("seq"), "seq",
                     [(t.lesson_session, "id", "session_id"), (t.lesson_detail, "id", "detail_id")])
    r = cut_lineage(r.join(ids, "seq", "left"))
    ok = F.col("status") == "accepted"
    out = r.select("seq", "status", "reason", "session_id", F.when(ok, F.col("instructor_id")).alias("instructor_id"),
                   F.col("slot_start").alias("start_time"), F.col("slot_end").alias("end_time"))
    acc = r.where(ok).crossJoin(F.broadcast(_course_type_id(t, kind)))
    sessions = acc.select(F.col("session_id").alias("id"), "course_type_id", "instructor_id",
                          F.col("slot_start").alias("start_time"), F.col("slot_end").alias("end_time"),
                          F.col("seq").alias(CREATED))
    detail = acc.select(
        F.col("detail_id").alias("id"), "session_id", F.lit(kind).alias("kind"),
        (F.col("instrument_id") if kind != "ensemble" else F.lit(None).cast("long")).alias("instrument_id"),
        (F.col("skill_level_id") if kind != "ensemble" else F.lit(None).cast("long")).alias("skill_level_id"),
        (F.col("genre_id") if kind == "ensemble" else F.lit(None).cast("long")).alias("genre_id"),
        (F.col("min_students") if kind != "individual" else F.lit(None).cast("int")).alias("min_nr_of_students"),
        (F.col("max_students") if kind != "individual" else F.lit(None).cast("int")).alias("max_nr_of_students"),
        F.col("seq").alias(CREATED))
    appended = {"lesson_session": sessions, "lesson_detail": detail}
    if with_student:
        appended["student_booking"] = acc.select("student_id", "session_id", F.col("received_at").alias("booked_at"),
                                                 F.col("seq").alias(CREATED))
    return WriteResult(out, appended=appended)


def _time_checks():
    bad_time = F.col("slot_start").isNull() | F.col("slot_end").isNull()
    return [(bad_time, "bad_time"), (F.col("slot_end") <= F.col("slot_start"), "reversed")]


def book_individual_lessons(t: School) -> WriteResult:
    """Book individual lessons: a qualified, free instructor, a new session, its detail row and the booking."""
    checks = [(F.col("student_id").isNull(), "unknown_student"),
              (F.col("instrument_id").isNull() | F.col("skill_level_id").isNull(), "unknown_name"), *_time_checks()]
    return _schedule(t, "book_individual_lesson", "individual", checks, teachers(t), "instrument_id", True)


def schedule_group_lessons(t: School) -> WriteResult:
    """Schedule new group lessons with a qualified, free instructor."""
    checks = [(F.col("instrument_id").isNull() | F.col("skill_level_id").isNull(), "unknown_name"), *_time_checks(),
              (F.col("min_students").isNull() | F.col("max_students").isNull(), "missing")]
    return _schedule(t, "add_group_lesson", "group", checks, teachers(t), "instrument_id", False)


def schedule_ensembles(t: School) -> WriteResult:
    """Schedule new ensembles with any free instructor."""
    checks = [(F.col("genre_id").isNull(), "unknown_name"), *_time_checks(),
              (F.col("min_students").isNull() | F.col("max_students").isNull(), "missing")]
    pool = all_instructors(t).withColumn("_key", F.lit(0))
    return _schedule(t, "add_ensemble", "ensemble", checks, pool, "_key", False)
