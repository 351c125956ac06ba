"""Registration and catalogue writes from the front-desk command log.

Each job takes the stored tables and the batch of commands of its action,
decides every command as if the batch were applied one command at a time in
``seq`` order, and returns one outcome row per command plus the new rows for
each table. Interactions between commands of one batch (a repeated identity
number, a pair linked twice, an instrument added twice) are resolved with
set operations per key instead of a serial loop.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import parse_price_text, price_text_valid, rtrim_blanks
from ..functions.positions import number_in_order, prefix_sums
from ..sources.storage import cut_lineage
from ..sources.tables import School
from .common import CREATED, SKILLED, requests, resolve_names_with, status_reason, tracks_creation, visible_to
from .lookups import resolve_student_by_pin


@dataclass
class WriteResult:
    """Outcome per command, plus new table versions (``tables``) or appended rows (``appended``)."""

    outcome: DataFrame
    appended: dict[str, DataFrame] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)


def next_id_base(df: DataFrame, col: str = "id") -> Column:
    """Scalar: one more than the largest stored id (1 for an empty table), as a one-row DataFrame column."""
    return F.coalesce(F.max(col), F.lit(0)) + 1


def assign_ids(new_rows: DataFrame, order_col: str, stored: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Give new rows surrogate ids above every stored id, in ``order_col`` order.

    ``stored`` lists (stored table, its id column, output column): each
    output column gets ``max(stored id) + 1 + rank``, so parent and child
    rows built from one new row share its rank. Ranks come from bucketed
    numbering, not a single-partition window.
    """
    ranked = number_in_order(new_rows, order_col, "_rank")
    for table, id_col, out in stored:
        base = table.agg(next_id_base(table, id_col).alias(f"_base_{out}"))
        ranked = ranked.crossJoin(F.broadcast(base)).withColumn(
            out, (F.col(f"_base_{out}") + F.col("_rank")).cast("long")).drop(f"_base_{out}")
    return ranked.drop("_rank")


# Declared maximum lengths of person fields in characters.
PERSON_LIMITS = {"first_name": 100, "last_name": 100, "street": 100, "city": 100, "email": 100, "zip": 10,
                 "phone": 50}
PERSON_FIELDS = ["pin", "first_name", "last_name", "street", "zip", "city", "phone", "email"]


REGISTRATIONS = ("add_student", "add_instructor")


def _register_people(t: School, action: str, role_col: str, among_all: bool) -> WriteResult:
    r = requests(t, *(REGISTRATIONS if among_all else [action])).select("seq", "action", *PERSON_FIELDS)
    missing = F.lit(False)
    for c in PERSON_FIELDS:
        missing = missing | F.col(c).isNull()
    too_long = F.length(rtrim_blanks("pin")) > 13
    for c, n in PERSON_LIMITS.items():
        too_long = too_long | (F.length(c) > n)
    r = r.withColumn("_pin", rtrim_blanks("pin")).withColumn("_pre", F.when(missing, "missing").when(
        too_long, "too_long"))
    stored = t.person.select(rtrim_blanks("personal_identity_number").alias("_pin")).distinct()
    valid = r.where(F.col("_pre").isNull()).join(stored, "_pin", "left_anti")
    winners = valid.groupBy("_pin").agg(F.min("seq").alias("seq")).withColumn("_win", F.lit(True))
    r = r.where(F.col("action") == action).join(winners.select("seq", "_win"), "seq", "left")
    reason = F.coalesce(F.col("_pre"), F.when(F.col("_win").isNull(), F.lit("duplicate_pin")))
    r = r.withColumn("reason", reason).withColumn("status", F.when(reason.isNull(), "accepted").otherwise("rejected"))
    acc = assign_ids(r.where(F.col("status") == "accepted").select("seq"), "seq",
                     [(t.person, "id", "person_id"), (t.person, role_col, role_col)])
    r = cut_lineage(r.join(acc, "seq", "left"))
    out = r.select("seq", "status", "reason", "person_id", role_col)
    new_people = (r.where(F.col("person_id").isNotNull()).select(
        F.col("person_id").alias("id"), F.col("pin").alias("personal_identity_number"), "first_name", "last_name",
        "street", "zip", "city", "phone", "email",
        (F.col(role_col) if role_col == "student_id" else F.lit(None).cast("long")).alias("student_id"),
        (F.col(role_col) if role_col == "instructor_id" else F.lit(None).cast("long")).alias("instructor_id"),
        (F.array().cast("array<bigint>") if role_col == "instructor_id" else F.lit(None).cast("array<bigint>"))
        .alias("instrument_ids"), F.col("seq").alias(CREATED)))
    return WriteResult(out, appended={"person": new_people})


def add_students(t: School, among_all: bool = False) -> WriteResult:
    """Register new students; refuse incomplete, over-long or already registered identity numbers.

    With ``among_all``, an earlier registration of an instructor counts too.
    """
    return _register_people(t, "add_student", "student_id", among_all)


def add_instructors(t: School, among_all: bool = False) -> WriteResult:
    """Register new instructors; refuse incomplete, over-long or already registered identity numbers.

    With ``among_all``, an earlier registration of a student counts too.
    """
    return _register_people(t, "add_instructor", "instructor_id", among_all)


def _name_role_counts(people: DataFrame, role_col: str) -> DataFrame:
    return people.groupBy("first_name", "last_name").agg(
        F.count(F.lit(1)).alias("_all"), F.count(role_col).alias("_with_role"), F.max(role_col).alias("_role"))


def _with_name_counts(t: School, r: DataFrame, role_col: str) -> DataFrame:
    """Add (_all, _with_role, _role) for the command's first and last name; only rows visible to the command."""
    if not tracks_creation(t.person):
        names = _name_role_counts(t.person.select("first_name", "last_name", role_col), role_col)
        return r.join(names, ["first_name", "last_name"], "left")
    p = t.person.select(F.col("first_name").alias("_f"), F.col("last_name").alias("_l"), role_col, CREATED)
    c = (r.select("seq", "first_name", "last_name")
         .join(p, (F.col("first_name") == F.col("_f")) & (F.col("last_name") == F.col("_l")))
         .where(visible_to("seq")).groupBy("seq")
         .agg(F.count(F.lit(1)).alias("_all"), F.count(role_col).alias("_with_role"), F.max(role_col).alias("_role")))
    return r.join(c, "seq", "left")


def add_instructor_instruments(t: School) -> WriteResult:
    """Add taught instruments from request lists: every element or none per request.

    Requests of one instructor interact (an instrument added by an earlier
    request makes a later one a duplicate). Each round accepts the earliest
    undecided request of every instructor and rejects the later requests
    that share an instrument with it, so the rounds are bounded by the
    number of instruments, not by the number of requests. Empty lists add
    nothing and are accepted at once.
    """
    r = requests(t, "add_instructor_instruments").select("seq", "first_name", "last_name", "instruments")
    r = _with_name_counts(t, r, "instructor_id")
    inst = t.dimension_entry.where(F.col("kind") == "instrument").select(F.col("name").alias("_el"),
                                                                        F.col("id").alias("_iid"))
    el = r.select("seq", F.posexplode_outer("instruments").alias("_p", "_el"))
    el = el.join(F.broadcast(inst), "_el", "left")
    per = el.groupBy("seq").agg(
        F.sum(F.when(F.col("_el").isNotNull() & F.col("_iid").isNull(), 1).otherwise(0)).alias("_unknown"),
        F.sum(F.when(F.col("_el").isNull() & F.col("_p").isNotNull(), 1).otherwise(0)).alias("_null_el"),
        (F.count("_iid") - F.count_distinct("_iid")).alias("_repeats"),
        F.sort_array(F.collect_list(F.when(F.col("_p").isNotNull(), F.struct("_p", "_iid")))).alias("_ids"))
    r = r.join(per, "seq", "left").withColumn("instructor_id", F.when(
        (F.coalesce("_with_role", F.lit(0)) >= 1) & (F.col("_all") == 1), F.col("_role")))
    pre = (F.when(F.coalesce("_with_role", F.lit(0)) == 0, "unknown_instructor")
           .when(F.col("_all") >= 2, "ambiguous").when(F.col("instruments").isNull(), "missing")
           .when((F.col("_unknown") > 0) | (F.col("_null_el") > 0), "unknown_instrument")
           .when(F.col("_repeats") > 0, "duplicate"))
    r = r.withColumn("_pre", pre).withColumn("added", F.transform("_ids", lambda s: s["_iid"]))
    # Already taught (stored) instruments make a request a duplicate.
    taught = (t.person.where(F.col("instructor_id").isNotNull())
              .select("instructor_id", F.explode("instrument_ids").alias("_iid")).distinct())
    cand = r.where(F.col("_pre").isNull()).select("seq", "instructor_id", "added")
    cand_el = cand.select("seq", "instructor_id", F.explode("added").alias("_iid"))
    clash = cand_el.join(taught, ["instructor_id", "_iid"], "left_semi").select("seq").distinct()
    decided_dup = clash
    accepted = cut_lineage(cand.where(F.size("added") == 0))
    pending = cand.where(F.size("added") > 0).join(clash, "seq", "left_anti")
    while True:
        pending = cut_lineage(pending)
        if pending.isEmpty():
            break
        first = pending.groupBy("instructor_id").agg(F.min("seq").alias("seq"))
        acc = pending.join(first.select("seq"), "seq", "left_semi")
        acc = cut_lineage(acc)
        accepted = accepted.unionByName(acc)
        acc_el = acc.select("instructor_id", F.explode("added").alias("_iid"))
        rest = pending.join(acc.select("seq"), "seq", "left_anti")
        rest_el = rest.select("seq", "instructor_id", F.explode("added").alias("_iid"))
        dup = rest_el.join(acc_el, ["instructor_id", "_iid"], "left_semi").select("seq").distinct()
        decided_dup = decided_dup.unionByName(dup)
        pending = rest.join(dup, "seq", "left_anti")
    acc_seqs = accepted.select("seq").withColumn("_acc", F.lit(True))
    dup_seqs = decided_dup.distinct().withColumn("_dup", F.lit(True))
    r = r.join(acc_seqs, "seq", "left").join(dup_seqs, "seq", "left")
    reason = F.coalesce(F.col("_pre"), F.when(F.col("_dup"), F.lit("duplicate")))
    out = r.select("seq", F.when(F.col("_acc"), "accepted").otherwise("rejected").alias("status"),
                   reason.alias("reason"), "instructor_id",
                   F.when(reason.isNull(), F.col("added")).alias("added_ids"))
    adds = out.where(F.col("status") == "accepted").select("instructor_id", "seq", F.posexplode("added_ids").alias(
        "_p", "instrument_id"))
    extra = adds.groupBy("instructor_id").agg(F.sort_array(F.collect_list(F.struct("seq", "_p", "instrument_id")))
                                              .alias("_new"))
    stored_ids = F.coalesce("instrument_ids", F.array().cast("array<bigint>"))
    person = (t.person.join(extra, "instructor_id", "left")
              .withColumn(SKILLED, F.concat(F.transform(stored_ids, lambda _: F.lit(None).cast("long")), F.coalesce(
                  F.transform("_new", lambda s: s["seq"]), F.array().cast("array<bigint>"))))
              .withColumn("instrument_ids", F.when(F.col("_new").isNull(), F.col("instrument_ids")).otherwise(
                  F.concat(stored_ids, F.transform("_new", lambda s: s["instrument_id"]))))
              .drop("_new").select(*t.person.columns, SKILLED))
    return WriteResult(out, tables={"person": person})


def link_contacts(t: School) -> WriteResult:
    """Link students to contact persons named in the commands, both found by first and last name."""
    r = requests(t, "link_contact").select("seq", "first_name", "last_name", "contact_first_name",
                                           "contact_last_name", "relation")
    r = _with_name_counts(t, r, "student_id")
    contacts = (t.contact_link.select(F.col("first_name").alias("contact_first_name"),
                                      F.col("last_name").alias("contact_last_name"), "contact_person_id").distinct()
                .groupBy("contact_first_name", "contact_last_name")
                .agg(F.count(F.lit(1)).alias("_contacts"), F.max("contact_person_id").alias("_cid")))
    r = r.join(contacts, ["contact_first_name", "contact_last_name"], "left")
    r = (r.withColumn("student_id", F.when((F.coalesce("_with_role", F.lit(0)) >= 1) & (F.col("_all") == 1),
                                           F.col("_role")))
         .withColumn("contact_person_id", F.when(F.col("_contacts") == 1, F.col("_cid"))))
    pre = (F.when(F.coalesce("_with_role", F.lit(0)) == 0, "unknown_student")
           .when(F.col("_all") >= 2, "ambiguous_student").when(F.col("_contacts").isNull(), "unknown_contact")
           .when(F.col("_contacts") >= 2, "ambiguous_contact").when(F.col("relation").isNull(), "missing")
           .when(F.length("relation") > 100, "too_long"))
    r = r.withColumn("_pre", pre)
    stored = t.contact_link.select("student_id", "contact_person_id").distinct()
    ok = r.where(F.col("_pre").isNull()).join(stored, ["student_id", "contact_person_id"], "left_anti")
    win = ok.groupBy("student_id", "contact_person_id").agg(F.min("seq").alias("seq")).select(
        "seq", F.lit(True).alias("_win"))
    r = cut_lineage(r.join(win, "seq", "left"))
    reason = F.coalesce(F.col("_pre"), F.when(F.col("_win").isNull(), F.lit("duplicate")))
    out = r.select("seq", F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
                   reason.alias("reason"), "student_id", "contact_person_id", "relation")
    details = (t.contact_link.groupBy("contact_person_id").agg(
        F.min_by(F.struct("first_name", "last_name", "phone", "email"), "student_id").alias("_d")))
    new = (out.where(F.col("status") == "accepted").join(details, "contact_person_id", "left")
           .select("contact_person_id", "student_id", "relation", F.col("_d.first_name").alias("first_name"),
                   F.col("_d.last_name").alias("last_name"), F.col("_d.phone").alias("phone"),
                   F.col("_d.email").alias("email"), F.col("seq").alias(CREATED)))
    return WriteResult(out, appended={"contact_link": new})


PRICE_OUTPUT = ["seq", "status", "reason", "course_type_id", "instrument_id", "skill_level_id", "price",
                "valid_start_time", "transaction_start_time", "price_id"]


def _lesson_price_requests(t: School, with_skill: bool, with_instrument: bool) -> WriteResult:
    r = requests(t, "add_lesson_price").select("seq", "received_at", "course_type", "skill", "instrument", "price")
    r = r.where(F.col("skill").isNotNull() == with_skill).where(F.col("instrument").isNotNull() == with_instrument)
    r = resolve_names_with(t, r.withColumnRenamed("price", "_price_text"),
                           [("course_type", "course_type", "course_type_id"), ("skill", "skill_level", "skill_level_id"),
                            ("instrument", "instrument", "instrument_id")])
    unknown = (F.col("course_type_id").isNull() | (F.col("skill").isNotNull() & F.col("skill_level_id").isNull())
               | (F.col("instrument").isNotNull() & F.col("instrument_id").isNull()))
    return _price_outcome(t, r, unknown, "lesson")


def _price_outcome(t: School, r: DataFrame, unknown: Column, kind: str) -> WriteResult:
    status, reason = status_reason([(unknown, "unknown_name"), (~price_text_valid("_price_text"), "bad_price")])
    r = r.withColumn("status", status).withColumn("reason", reason)
    acc = assign_ids(r.where(F.col("status") == "accepted").select("seq"), "seq", [(t.price_list, "id", "price_id")])
    ok = F.col("status") == "accepted"
    r = cut_lineage(r.join(acc, "seq", "left")).select(
        "*", F.when(ok, parse_price_text("_price_text")).alias("price"),
        F.when(ok, F.to_date("received_at")).alias("valid_start_time"),
        F.when(ok, F.to_date("received_at").cast("timestamp_ntz")).alias("transaction_start_time"))
    new = r.where(ok).select(
        F.col("price_id").alias("id"), F.lit(kind).alias("list_kind"),
        (F.col("course_type_id") if kind == "lesson" else F.lit(None).cast("long")).alias("course_type_id"),
        "instrument_id", (F.col("skill_level_id") if kind == "lesson" else F.lit(None).cast("long"))
        .alias("skill_level_id"), "price", "valid_start_time", F.lit(None).cast("date").alias("valid_end_time"),
        "transaction_start_time", F.lit(None).cast("timestamp_ntz").alias("transaction_end_time"))
    return WriteResult(r, appended={"price_list": new})


def all_price_changes(t: School) -> DataFrame:
    """The accepted price rows of all four price commands, numbered together above the stored ids."""
    jobs = (add_default_prices, add_skill_prices, add_instrument_prices, add_rental_prices)
    rows = None
    for k, job in enumerate(jobs):
        own = job(t).appended["price_list"].withColumn("_order", F.col("id") * len(jobs) + k).drop("id")
        rows = own if rows is None else rows.unionByName(own)
    return assign_ids(rows, "_order", [(t.price_list, "id", "id")]).select(*t.price_list.columns)


def add_default_prices(t: School) -> WriteResult:
    res = _lesson_price_requests(t, False, False)
    return WriteResult(res.outcome.select(*PRICE_OUTPUT), res.appended)


def add_skill_prices(t: School) -> WriteResult:
    res = _lesson_price_requests(t, True, False)
    return WriteResult(res.outcome.select(*PRICE_OUTPUT), res.appended)


def add_instrument_prices(t: School) -> WriteResult:
    res = _lesson_price_requests(t, True, True)
    return WriteResult(res.outcome.select(*PRICE_OUTPUT), res.appended)


def add_rental_prices(t: School) -> WriteResult:
    """Open-ended monthly rental prices per instrument, valid and recorded from the day of the command."""
    r = requests(t, "add_rental_price").select("seq", "received_at", "instrument", F.col("price").alias("_price_text"))
    r = resolve_names_with(t, r, [("instrument", "instrument", "instrument_id")])
    res = _price_outcome(t, r, F.col("instrument_id").isNull(), "rental")
    return WriteResult(res.outcome.select("seq", "status", "reason", "instrument_id", "price", "valid_start_time",
                                          "transaction_start_time", "price_id"), res.appended)


def add_stock(t: School) -> WriteResult:
    """Expand stock commands into individual rentable items with consecutive new ids."""
    r = requests(t, "add_rentable_instrument").select("seq", "instrument", "brand", "quantity")
    r = resolve_names_with(t, r, [("instrument", "instrument", "instrument_id"), ("brand", "brand", "brand_id")])
    status, reason = status_reason([(F.col("instrument_id").isNull() | F.col("brand_id").isNull(), "unknown_name"),
                                    (F.col("quantity").isNull(), "missing")])
    r = r.withColumn("status", status).withColumn("reason", reason).withColumn(
        "items_added", F.when(status == "accepted", F.greatest(F.col("quantity"), F.lit(0))).cast("int"))
    acc = prefix_sums(r.where(F.col("status") == "accepted").select("seq", "items_added"), "seq", "items_added",
                      "_off")
    base = t.rentable_instrument.agg(next_id_base(t.rentable_instrument).alias("_base"))
    acc = acc.crossJoin(F.broadcast(base)).withColumn("_first", F.col("_base") + F.col("_off"))
    acc = acc.withColumn("new_item_ids", F.transform(F.array_repeat(F.lit(0), F.col("items_added")),
                                                     lambda _, i: F.col("_first") + i))
    out = cut_lineage(r.join(acc.select("seq", "new_item_ids"), "seq", "left").select(
        "seq", "status", "reason", "instrument_id", "brand_id", "items_added", "new_item_ids"))
    items = out.where(F.col("status") == "accepted").select(F.explode("new_item_ids").alias("id"), "instrument_id",
                                                            "brand_id", F.col("seq").alias(CREATED))
    return WriteResult(out, appended={"rentable_instrument": items})


def discover_siblings(t: School, new_students: DataFrame | None = None) -> WriteResult:
    """New sibling pairs: different students sharing last name, street, zip and city exactly.

    The self join is on the four household columns; a very large household
    (a placeholder address) is one hot join key, which adaptive execution
    splits. Pairs already stored as (smaller, larger) are skipped, so a
    rerun after appending finds nothing. With ``new_students`` (rows of the
    person table) only pairs with one of them are looked for: other
    households are not paired at all.
    """
    keys = ["last_name", "street", "zip", "city"]
    s = t.person.where(F.col("student_id").isNotNull())
    for k in keys:
        s = s.where(F.col(k).isNotNull())
    s = s.select(*keys, "student_id").distinct()
    asked = s if new_students is None else new_students.select(*keys, "student_id").distinct()
    a = asked.withColumnRenamed("student_id", "_a")
    b = s.withColumnRenamed("student_id", "_b")
    one_way = F.col("_a") < F.col("_b") if new_students is None else F.col("_a") != F.col("_b")
    pairs = (a.join(b, keys).where(one_way).select(F.least("_a", "_b").alias("sibling_1"), F.greatest("_a", "_b").alias("sibling_2"))
             .distinct())
    new = pairs.join(t.sibling, ["sibling_1", "sibling_2"], "left_anti")
    return WriteResult(new, appended={"sibling": new})


def household_sizes(t: School, max_size: int) -> DataFrame:
    """Households of two or more students with their pair counts, flagged when over ``max_size``."""
    keys = ["last_name", "street", "zip", "city"]
    s = t.person.where(F.col("student_id").isNotNull())
    for k in keys:
        s = s.where(F.col(k).isNotNull())
    g = s.groupBy(*keys).agg(F.count_distinct("student_id").alias("students")).where(F.col("students") >= 2)
    return g.select(*keys, "students", (F.col("students") * (F.col("students") - 1) / 2).cast("long").alias("pairs"),
                    (F.col("students") > max_size).alias("oversized"))


def _book_existing(t: School, action: str, session_finder, enforce_capacity: bool = False) -> WriteResult:
    r = requests(t, action)
    r = resolve_student_by_pin(t.replace(person=t.person.where(F.col("student_id").isNotNull())), r)
    found = session_finder(t).select("seq", "session_id")
    r = r.join(found, "seq", "left")
    stored = t.student_booking.select("student_id", "session_id").distinct()
    ok = (r.where(F.col("student_id").isNotNull() & F.col("session_id").isNotNull())
          .join(stored, ["student_id", "session_id"], "left_anti"))
    win = ok.groupBy("student_id", "session_id").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("_w"))
    r = r.join(win, "seq", "left")
    checks = [(F.col("student_id").isNull(), "unknown_student"), (F.col("session_id").isNull(), "unknown_session"),
              (F.col("_w").isNull(), "duplicate")]
    if enforce_capacity:
        # Seats left per session: the largest capacity of its detail rows less its distinct booked students.
        from pyspark.sql import Window
        cap = t.lesson_detail.groupBy("session_id").agg(F.max("max_nr_of_students").alias("_max"))
        held = stored.groupBy("session_id").agg(F.count(F.lit(1)).alias("_held"))
        rank = F.row_number().over(Window.partitionBy("session_id").orderBy("seq"))
        seats = (r.where(F.col("_w")).select("seq", "session_id").withColumn("_rank", rank)
                 .join(cap, "session_id", "left").join(held, "session_id", "left")
                 .select("seq", (F.col("_max").isNotNull()
                                 & (F.coalesce("_held", F.lit(0)) + F.col("_rank") > F.col("_max"))).alias("_full")))
        r = r.join(seats, "seq", "left")
        checks.append((F.coalesce("_full", F.lit(False)), "full"))
    status, reason = status_reason(checks)
    r = cut_lineage(r.withColumn("_status", status).withColumn("_reason", reason))
    status, reason = F.col("_status"), F.col("_reason")
    out = r.select("seq", status.alias("status"), reason.alias("reason"), "student_id", "session_id")
    new = r.where(status == "accepted").select("student_id", "session_id", F.col("received_at").alias("booked_at"),
                                               F.col("seq").alias(CREATED))
    return WriteResult(out, appended={"student_booking": new})


def book_group_lessons(t: School, enforce_capacity: bool = False) -> WriteResult:
    """Book students onto existing group lessons found by instrument, skill and exact start.

    Capacity is not checked by default, as at the front desk; with
    ``enforce_capacity=True`` bookings beyond the seats left are refused as
    ``full``, earlier commands first.
    """
    from .lookups import find_group_session
    return _book_existing(t, "book_group_lesson", find_group_session, enforce_capacity)


def book_ensembles(t: School, enforce_capacity: bool = False) -> WriteResult:
    """Book students onto existing ensembles found by genre and exact start (capacity optional, as above)."""
    from .lookups import find_ensemble_session
    return _book_existing(t, "book_ensemble", find_ensemble_session, enforce_capacity)


def return_instruments(t: School) -> WriteResult:
    """Close open rentals from return commands; the merged rentals table carries the new return times.

    A rental that carries the command that made it is known to later commands only.
    """
    r = requests(t, "return_instrument").select("seq", "received_at", "rental_id")
    made = F.col(CREATED) if tracks_creation(t.rentals) else F.lit(None).cast("long")
    rent = t.rentals.select(F.col("id").alias("_id"), "time_of_rent", F.col("return_time").alias("_stored"),
                            F.lit(True).alias("_known"), F.coalesce(made, F.lit(-1)).alias("_made"))
    r = r.join(rent, (F.col("rental_id") == F.col("_id")) & (F.col("_made") < F.col("seq")), "left").drop("_id", "_made")
    cand = r.where(F.col("_known") & F.col("_stored").isNull() & (F.col("received_at") >= F.col("time_of_rent")))
    first = cand.groupBy("rental_id").agg(F.min("seq").alias("_acc"))
    r = r.join(first, "rental_id", "left")
    status, reason = status_reason([
        (F.col("rental_id").isNull(), "missing"), (F.col("_known").isNull(), "unknown_rental"),
        (F.col("_stored").isNotNull() | (F.col("_acc").isNotNull() & (F.col("seq") > F.col("_acc"))),
         "already_returned"),
        (F.col("received_at") < F.col("time_of_rent"), "before_rent")])
    out = cut_lineage(r.select("seq", status.alias("status"), reason.alias("reason"), "rental_id",
                               F.when(status == "accepted", F.col("received_at")).alias("return_time")))
    ret = out.where(F.col("status") == "accepted").select(F.col("rental_id").alias("id"),
                                                          F.col("return_time").alias("_new"))
    merged = (t.rentals.join(ret, "id", "left")
              .withColumn("return_time", F.coalesce("return_time", "_new")).drop("_new").select(*t.rentals.columns))
    return WriteResult(out, tables={"rentals": merged})


# Commands that create rows, with the tables whose ids they need.
ID_PLAN = {
    "add_student": [("person", "id"), ("person", "student_id")],
    "add_instructor": [("person", "id"), ("person", "instructor_id")],
    "add_group_lesson": [("lesson_session", "id"), ("lesson_detail", "id")],
    "add_ensemble": [("lesson_session", "id"), ("lesson_detail", "id")],
    "book_individual_lesson": [("lesson_session", "id"), ("lesson_detail", "id")],
    "rent_instrument": [("rentals", "id")],
    "add_lesson_price": [("price_list", "id")],
    "add_rental_price": [("price_list", "id")],
}


def planned_ids(t: School) -> DataFrame:
    """(seq, table, column, id) for every command that creates rows, before any validation.

    Ids of one table are consecutive in ``seq`` order above the stored
    maximum, over all commands that add to that table, so they never
    collide; a command adding a parent and a child row gets one rank in both.
    """
    from functools import reduce
    r = requests(t).select("seq", "action")
    parts = []
    by_target: dict[tuple[str, str], list[str]] = {}
    for action, targets in ID_PLAN.items():
        for target in targets:
            by_target.setdefault(target, []).append(action)
    for (table, col), actions in by_target.items():
        rows = r.where(F.col("action").isin(actions)).select("seq")
        ids = assign_ids(rows, "seq", [(t.table(table), col, "id")])
        parts.append(ids.select("seq", F.lit(table).alias("table"), F.lit(col).alias("column"), "id"))
    # A stock command creates as many items as it says.
    stock = requests(t, "add_rentable_instrument").where(F.col("quantity") > 0).select("seq", "quantity")
    first = prefix_sums(stock, "seq", "quantity", "_off").crossJoin(
        F.broadcast(t.rentable_instrument.agg(next_id_base(t.rentable_instrument).alias("_base"))))
    items = first.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("quantity") - 1)))
    parts.append(items.select("seq", F.lit("rentable_instrument").alias("table"), F.lit("id").alias("column"),
                              (F.col("_base") + F.col("_off") + F.col("_i")).cast("long").alias("id")))
    return reduce(lambda a, b: a.unionByName(b), parts)
