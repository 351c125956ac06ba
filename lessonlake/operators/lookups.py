"""Lookups over a table of requests: each adds its answer as columns and keeps one row per request.

The original one-row functions (find an instructor by name, pick a free
instructor for a slot, pick a free rental item ...) become joins of the
whole request batch against the stored tables. "Pick any one" choices are
made by a seeded hash, so a rerun over the same inputs picks the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import parse_time_text, rtrim_blanks, stable_rank_key
from ..functions.expressions import overlaps
from ..functions.intervals import with_buckets
from ..functions.positions import number_within_groups
from ..sources.tables import School
from .common import CREATED, SKILLED, dimension, requests, resolve_names_with, settings_row, tracks_creation, ts_lit, visible_to

SEED = 77
PROBES = 8
# Width of the time buckets that pair requested slots with busy sessions (sessions last 30-120 minutes).
BUSY_BUCKET_HOURS = 4


def _name_matches(people: DataFrame, role_col: str, out_col: str) -> DataFrame:
    """Per (first_name, last_name): number of person rows and the role id when exactly one row matches."""
    return people.groupBy("first_name", "last_name").agg(
        F.count(F.lit(1)).alias("_matches"), F.max(role_col).alias("_role"))


def _resolve_status(df: DataFrame, out_col: str) -> DataFrame:
    found = (F.col("_matches") == 1) & F.col("_role").isNotNull()
    status = (F.when(F.col("_matches").isNull(), "unknown").when(F.col("_matches") >= 2, "ambiguous")
              .when(found, "found").otherwise("unknown"))
    return (df.withColumn(out_col, F.when(found, F.col("_role")))
            .withColumn("status", status).drop("_matches", "_role"))


def resolve_person_by_name(t: School, reqs: DataFrame, first: str, last: str, role_col: str,
                           out_col: str) -> DataFrame:
    """Add ``out_col`` and ``status`` (found, unknown, ambiguous) for a name in ``reqs``.

    A name shared by two person rows in any role is ambiguous; a single
    match without the role is unknown.
    """
    if tracks_creation(t.person):
        people = t.person.select(F.col("first_name").alias("_k1"), F.col("last_name").alias("_k2"),
                                 F.col(role_col).alias("_r"), CREATED)
        return _resolve_visible(reqs, people, [F.col(first), F.col(last)], out_col)
    m = _name_matches(t.person.select("first_name", "last_name", role_col), role_col, out_col)
    m = m.withColumnRenamed("first_name", "_f").withColumnRenamed("last_name", "_l")
    j = reqs.join(m, (reqs[first] == m["_f"]) & (reqs[last] == m["_l"]), "left").drop("_f", "_l")
    return _resolve_status(j, out_col)


def instructor_by_name(t: School) -> DataFrame:
    r = requests(t, "add_instructor_instruments").select("seq", "first_name", "last_name")
    return resolve_person_by_name(t, r, "first_name", "last_name", "instructor_id", "instructor_id") \
        .select("seq", "instructor_id", "status")


def student_by_name(t: School) -> DataFrame:
    r = requests(t, "link_contact").select("seq", "first_name", "last_name")
    return resolve_person_by_name(t, r, "first_name", "last_name", "student_id", "student_id") \
        .select("seq", "student_id", "status")


def resolve_student_by_pin(t: School, reqs: DataFrame, pin_col: str = "pin") -> DataFrame:
    """Add ``student_id`` and ``status`` for identity numbers, trailing blanks ignored on both sides.

    The join key is hot (a shared drop-in identity number is on many
    requests); adaptive execution splits that skewed partition of the
    request side, since the person side has one row per number.
    """
    if tracks_creation(t.person):
        return _resolve_visible(reqs, t.person.select(rtrim_blanks("personal_identity_number").alias("_k1"),
                                                      F.lit(0).alias("_k2"), F.col("student_id").alias("_r"), CREATED),
                                [rtrim_blanks(pin_col), F.lit(0)], "student_id")
    m = (t.person.select(rtrim_blanks("personal_identity_number").alias("_pin"), "student_id")
         .groupBy("_pin").agg(F.count(F.lit(1)).alias("_matches"), F.max("student_id").alias("_role")))
    j = reqs.withColumn("_rpin", rtrim_blanks(pin_col))
    j = j.join(m, j["_rpin"] == m["_pin"], "left").drop("_pin", "_rpin")
    return _resolve_status(j, "student_id")


def _resolve_visible(reqs: DataFrame, people: DataFrame, keys: list, out_col: str) -> DataFrame:
    """Per-command resolution when people carry creation seqs: count only rows made before the command."""
    r = reqs.withColumn("_q1", keys[0]).withColumn("_q2", keys[1])
    cand = (r.select("seq", "_q1", "_q2").join(people, (F.col("_q1") == F.col("_k1")) & (F.col("_q2") == F.col("_k2")))
            .where(visible_to("seq"))
            .groupBy("seq").agg(F.count(F.lit(1)).alias("_matches"), F.max("_r").alias("_role")))
    return _resolve_status(r.join(cand, "seq", "left").drop("_q1", "_q2"), out_col)


def student_by_identity(t: School) -> DataFrame:
    r = requests(t).where(F.col("pin").isNotNull()).select("seq", "pin")
    return resolve_student_by_pin(t, r).select("seq", "student_id", "status")


def resolve_names(t: School) -> DataFrame:
    """Every named instrument, skill, genre, brand and course type of every request as dimension ids."""
    r = requests(t).select("seq", "instrument", "skill", "genre", "brand", "course_type")
    r = resolve_names_with(t, r, [("instrument", "instrument", "instrument_id"),
                                  ("skill", "skill_level", "skill_level_id"), ("genre", "genre", "genre_id"),
                                  ("brand", "brand", "brand_id"), ("course_type", "course_type", "course_type_id")])
    return r.select("seq", "instrument_id", "skill_level_id", "genre_id", "brand_id", "course_type_id")


def with_settings(t: School) -> DataFrame:
    return settings_row(t)


def teachers(t: School) -> DataFrame:
    """(instrument_id, instructor_id) for every instrument listed by a person with an instructor id.

    While a command log is applied, ``since`` is the command that added the
    skill (-1 if it was stored before); it counts only for later commands.
    """
    p = t.person.where(F.col("instructor_id").isNotNull())
    if SKILLED not in t.person.columns:
        return (p.select("instructor_id", F.explode("instrument_ids").alias("instrument_id"))
                .where(F.col("instrument_id").isNotNull()).distinct())
    skills = p.select("instructor_id", F.explode(F.arrays_zip("instrument_ids", SKILLED)).alias("_s"))
    return (skills.where(F.col("_s.instrument_ids").isNotNull())
            .groupBy(F.col("_s.instrument_ids").alias("instrument_id"), "instructor_id")
            .agg(F.min(F.coalesce(F.col(f"_s.{SKILLED}"), F.lit(-1))).alias("since")))


def all_instructors(t: School) -> DataFrame:
    p = t.person.where(F.col("instructor_id").isNotNull())
    if not tracks_creation(t.person):
        return p.select("instructor_id").distinct()
    return p.groupBy("instructor_id").agg(F.min(F.coalesce(CREATED, F.lit(-1))).alias("since"))


def busy_intervals(t: School, slots: DataFrame | None = None) -> DataFrame:
    """Stored sessions as (instructor_id, b_start, b_end), optionally only those that can meet ``slots``.

    With ``slots`` (slot_start, slot_end), the earliest start and latest end
    of the requested slots bound the sessions read: a session can overlap a
    slot only if one of its ends lies after the earliest slot start and one
    lies before the latest slot end. Both tests are plain column
    comparisons, so they reach the Parquet scan.
    """
    s = t.lesson_session.where(F.col("instructor_id").isNotNull())
    if slots is not None:
        lo, hi = slots.agg(F.min(F.least("slot_start", "slot_end")), F.max(F.greatest("slot_start", "slot_end"))).first()
        if lo is None:
            s = s.where(F.lit(False))
        else:
            lo_l, hi_l = ts_lit(lo), ts_lit(hi)
            s = s.where(((F.col("start_time") >= lo_l) | (F.col("end_time") >= lo_l))
                        & ((F.col("start_time") <= hi_l) | (F.col("end_time") <= hi_l)))
    return s.select("instructor_id", F.col("start_time").alias("b_start"), F.col("end_time").alias("b_end"))


def numbered_pool(pool: DataFrame, key_cols: list[str], member: str) -> DataFrame:
    """The pool's distinct members numbered 0..n-1 per key (``_pos``), with the pool size ``_n``."""
    since = [c for c in ("since",) if c in pool.columns]
    return number_within_groups(pool.select(*key_cols, member, *since).distinct(), key_cols, [member],
                                out="_pos", size_out="_n")


def _not_busy(cands: DataFrame, busy: DataFrame, member: str, start: str, end: str) -> DataFrame:
    """The candidates (distinct rows) none of whose member's busy intervals overlaps their slot.

    Candidates and busy intervals meet on (member, time bucket) in one left
    join with the exact overlap test.
    """
    c = with_buckets(cands, start, end, BUSY_BUCKET_HOURS, "_bucket")
    b = with_buckets(busy.select(member, "b_start", "b_end").withColumn("_busy", F.lit(1)), "b_start", "b_end",
                     BUSY_BUCKET_HOURS, "_bucket")
    cond = ((c[member] == b[member]) & (c["_bucket"] == b["_bucket"]) & overlaps(c[start], c[end], b["b_start"], b["b_end"]))
    return (c.join(b, cond, "left").groupBy(*(c[x] for x in cands.columns)).agg(F.max(b["_busy"]).alias("_hit"))
            .where(F.col("_hit").isNull()).drop("_hit"))


def pick_from_pool(reqs: DataFrame, pool: DataFrame, key_cols: list[str], member: str, out: str,
                   busy: DataFrame | None = None, seed: int = SEED, probes: int = PROBES,
                   slot_start: str = "slot_start", slot_end: str = "slot_end",
                   numbered: DataFrame | None = None) -> DataFrame:
    """Pick one ``member`` of the request's pool (rows of ``pool`` with equal ``key_cols``) per request.

    With ``busy`` intervals (member, b_start, b_end), a member is eligible
    only if none overlaps the request's slot, and members with ``since`` only
    for requests after it. The pick is exact without pairing requests with
    members: each request first probes ``probes`` hashed positions of its
    numbered pool and keeps the first eligible one. Where all probes fail, the
    free members are found once per distinct slot, however many requests ask
    for it, and dealt to those requests by a hash. Adds ``out`` (NULL when no
    member is eligible); one row per request, keyed by ``seq``.
    """
    if numbered is None:
        numbered = numbered_pool(pool, key_cols, member)
    # One row per pool key: the keys are dimension ids (or a single constant), a bounded set.
    sizes = F.broadcast(numbered.select(*key_cols, "_n").distinct())
    if busy is None:
        base = reqs.select("seq", *key_cols).join(sizes, key_cols)
        picks = base.withColumn("_pos", F.pmod(stable_rank_key(seed, "seq"), F.col("_n"))).join(
            numbered.drop("_n"), [*key_cols, "_pos"]).select("seq", F.col(member).alias(out))
        return reqs.join(picks, "seq", "left")

    dated = "since" in numbered.columns
    base = reqs.select("seq", *key_cols, slot_start, slot_end)
    probe = (base.join(sizes, key_cols, "inner")
             .withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(probes - 1))))
             .withColumn("_pos", F.pmod(stable_rank_key(seed, "seq", "_j"), F.col("_n")))
             .join(numbered.drop("_n"), key_cols + ["_pos"], "inner"))
    if dated:
        probe = probe.where(F.col("since") < F.col("seq"))
    probe = probe.groupBy("seq", member, slot_start, slot_end).agg(F.min("_j").alias("_j"))
    first = _not_busy(probe, busy, member, slot_start, slot_end).groupBy("seq").agg(F.min_by(member, "_j").alias(out))

    rest = base.join(first, "seq", "left_anti")
    slot = [*key_cols, slot_start, slot_end]
    # Slots and members meet on (key, position), which spreads even a single-key pool over all partitions.
    members = (rest.select(slot).distinct().join(sizes, key_cols)
               .withColumn("_pos", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
               .join(numbered.drop("_n"), key_cols + ["_pos"]).drop("_pos", "_n"))
    free = _not_busy(members, busy, member, slot_start, slot_end)
    lasting = number_within_groups(free.where(F.col("since") < 0) if dated else free, slot, [member], out="_pos", size_out="_n")
    second = (rest.join(lasting.select(*slot, "_n").distinct(), slot)
              .withColumn("_pos", F.pmod(stable_rank_key(seed, "seq"), F.col("_n")))
              .join(lasting.drop("_n"), [*slot, "_pos"]).select("seq", F.col(member).alias(out)))
    picks = first.unionByName(second)
    if dated:  # members that joined the pool during the batch
        late = (rest.join(second, "seq", "left_anti").join(free.where(F.col("since") >= 0), slot)
                .where(F.col("since") < F.col("seq")).groupBy("seq").agg(F.min(member).alias(out)))
        picks = picks.unionByName(late)
    return reqs.join(picks, "seq", "left")


def _lesson_requests(t: School, *actions: str) -> DataFrame:
    r = requests(t, *actions)
    r = resolve_names_with(t, r, [("instrument", "instrument", "instrument_id")])
    return (r.withColumn("slot_start", parse_time_text("start_time"))
            .withColumn("slot_end", parse_time_text("end_time")))


def pick_qualified_instructor(t: School) -> DataFrame:
    r = requests(t, "book_individual_lesson", "add_group_lesson").select("seq", "instrument")
    r = resolve_names_with(t, r, [("instrument", "instrument", "instrument_id")])
    out = pick_from_pool(r.where(F.col("instrument_id").isNotNull()), teachers(t), ["instrument_id"],
                         "instructor_id", "instructor_id")
    return r.join(out.select("seq", "instructor_id"), "seq", "left").select("seq", "instrument_id", "instructor_id")


def pick_free_instructor(t: School) -> DataFrame:
    r = _lesson_requests(t, "add_ensemble").withColumn("_all", F.lit(0))
    ok = r.where(F.col("slot_start").isNotNull() & F.col("slot_end").isNotNull())
    pool = all_instructors(t).withColumn("_all", F.lit(0))
    out = pick_from_pool(ok.select("seq", "_all", "slot_start", "slot_end"), pool, ["_all"], "instructor_id",
                         "instructor_id", busy=busy_intervals(t, ok))
    return r.join(out.select("seq", "instructor_id"), "seq", "left").select(
        "seq", "slot_start", "slot_end", "instructor_id")


def pick_qualified_free_instructor(t: School) -> DataFrame:
    r = _lesson_requests(t, "book_individual_lesson", "add_group_lesson")
    ok = r.where(F.col("instrument_id").isNotNull() & F.col("slot_start").isNotNull()
                 & F.col("slot_end").isNotNull())
    out = pick_from_pool(ok.select("seq", "instrument_id", "slot_start", "slot_end"), teachers(t),
                         ["instrument_id"], "instructor_id", "instructor_id", busy=busy_intervals(t, ok))
    return r.join(out.select("seq", "instructor_id"), "seq", "left").select(
        "seq", "instrument_id", "slot_start", "slot_end", "instructor_id")


def _course_type_sessions(t: School, name: str, keep_created: bool = False) -> DataFrame:
    ct = dimension(t, "course_type", "course_type_id", "_ct").where(F.col("_ct") == name).select("course_type_id")
    extra = [CREATED] if keep_created and tracks_creation(t.lesson_session) else []
    return t.lesson_session.join(ct, "course_type_id", "left_semi").select(
        F.col("id").alias("session_id"), "start_time", *extra)


def ensemble_sessions_by_key(t: School) -> DataFrame:
    """(genre_id, start_time) -> smallest qualifying ensemble session id."""
    s = _course_type_sessions(t, "ensemble")
    d = t.lesson_detail.where(F.col("kind") == "ensemble").select("session_id", "genre_id")
    return s.join(d, "session_id").groupBy("genre_id", "start_time").agg(F.min("session_id").alias("session_id"))


def group_sessions_by_key(t: School) -> DataFrame:
    """(instrument_id, skill_level_id, start_time) -> smallest qualifying group session id."""
    s = _course_type_sessions(t, "group")
    d = t.lesson_detail.where(F.col("kind") == "group").select("session_id", "instrument_id", "skill_level_id")
    return (s.join(d, "session_id").groupBy("instrument_id", "skill_level_id", "start_time")
            .agg(F.min("session_id").alias("session_id")))


def _find_visible(t: School, r: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    """Session lookup when sessions carry creation seqs: only sessions made before the command qualify."""
    s = _course_type_sessions(t, kind, keep_created=True)
    d = t.lesson_detail.where(F.col("kind") == kind).select("session_id", *[k for k in keys if k != "start_time"])
    q = s.join(d, "session_id")
    hit = (r.select("seq", *keys).join(q, keys).where(visible_to("seq"))
           .groupBy("seq").agg(F.min("session_id").alias("session_id")))
    return r.join(hit, "seq", "left")


def find_ensemble_session(t: School) -> DataFrame:
    r = requests(t, "book_ensemble").select("seq", "genre", F.col("start_time").alias("_t"))
    r = resolve_names_with(t, r, [("genre", "genre", "genre_id")]).withColumn("start_time", parse_time_text("_t"))
    if tracks_creation(t.lesson_session):
        return _find_visible(t, r, "ensemble", ["genre_id", "start_time"]).select(
            "seq", "genre_id", "start_time", "session_id")
    return r.join(ensemble_sessions_by_key(t), ["genre_id", "start_time"], "left").select(
        "seq", "genre_id", "start_time", "session_id")


def find_group_session(t: School) -> DataFrame:
    r = requests(t, "book_group_lesson").select("seq", "instrument", "skill", F.col("start_time").alias("_t"))
    r = resolve_names_with(t, r, [("instrument", "instrument", "instrument_id"),
                                  ("skill", "skill_level", "skill_level_id")])
    r = r.withColumn("start_time", parse_time_text("_t"))
    if tracks_creation(t.lesson_session):
        return _find_visible(t, r, "group", ["instrument_id", "skill_level_id", "start_time"]).select(
            "seq", "instrument_id", "skill_level_id", "start_time", "session_id")
    return r.join(group_sessions_by_key(t), ["instrument_id", "skill_level_id", "start_time"], "left").select(
        "seq", "instrument_id", "skill_level_id", "start_time", "session_id")


def open_rentals_per_student(t: School) -> DataFrame:
    return (t.rentals.where(F.col("return_time").isNull()).groupBy("student_id")
            .agg(F.count(F.lit(1)).cast("int").alias("open_rentals")))


def open_rental_counts(t: School) -> DataFrame:
    s = t.person.where(F.col("student_id").isNotNull()).select("student_id").distinct()
    return s.join(open_rentals_per_student(t), "student_id", "left").select(
        "student_id", F.coalesce("open_rentals", F.lit(0)).cast("int").alias("open_rentals"))


def free_items(t: School) -> DataFrame:
    """Items with no open rental: (item_id, instrument_id, brand_id)."""
    open_ = t.rentals.where(F.col("return_time").isNull()).select(F.col("rentable_instrument_id").alias("item_id"))
    items = t.rentable_instrument.select(F.col("id").alias("item_id"), "instrument_id", "brand_id")
    return items.join(open_, "item_id", "left_anti")


def _rent_requests(t: School) -> DataFrame:
    r = requests(t, "rent_instrument").select("seq", "instrument", "brand")
    return resolve_names_with(t, r, [("instrument", "instrument", "instrument_id"), ("brand", "brand", "brand_id")])


def pick_item_by_brand(t: School) -> DataFrame:
    r = _rent_requests(t)
    ok = r.where(F.col("instrument_id").isNotNull() & F.col("brand_id").isNotNull())
    out = pick_from_pool(ok.select("seq", "instrument_id", "brand_id"),
                         free_items(t).where(F.col("brand_id").isNotNull()), ["instrument_id", "brand_id"],
                         "item_id", "item_id")
    return r.join(out.select("seq", "item_id"), "seq", "left").select("seq", "instrument_id", "brand_id", "item_id")


def pick_item(t: School) -> DataFrame:
    r = _rent_requests(t).drop("brand_id")
    ok = r.where(F.col("instrument_id").isNotNull())
    out = pick_from_pool(ok.select("seq", "instrument_id"), free_items(t).select("instrument_id", "item_id"),
                         ["instrument_id"], "item_id", "item_id")
    return r.join(out.select("seq", "item_id"), "seq", "left").select("seq", "instrument_id", "item_id")
