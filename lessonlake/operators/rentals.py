"""Instrument rentals: admission in call order, stock, charges, overdue leases.

Rental admission is the one job where every command depends on the ones
before it: a student's earlier acceptances use up the rental limit, and any
student's earlier acceptances use up the items of a pool; returns and new
items between the commands give room again. Instead of a serial loop it runs
in rounds over the whole batch. For every undecided request two running
totals per student and per pool bound how many earlier requests can have been
accepted: at most what the room at each moment lets in, at least those
accepted for certain. A request that has room at most is accepted, one that
has none at least is refused; the rest waits for the next round. The earliest
undecided request is always decided, and the number of rounds does not grow
with the length of a student's or a pool's queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import add_months_keep_time
from ..functions.positions import earlier, number_within_groups
from ..sources.storage import cut_lineage
from ..sources.tables import School
from .common import CREATED, requests, resolve_names_with, settings_row, tracks_creation, ts_lit
from .ingest import WriteResult, assign_ids
from .lookups import resolve_student_by_pin
from .pricing import rental_price_on

NO_LIMIT = 1 << 60
# Running totals over commands are taken within ranges of so many call numbers.
SEQ_RANGE = 1 << 12
POOL = ["instrument_id", "brand_id"]
ADMISSION_COLUMNS = ["seq", "status", "reason", "student_id", "instrument_id", "brand_id", "item_id", "time_of_rent",
                     "lease_end_time"]


def rent_requests(t: School, reqs: DataFrame | None = None) -> DataFrame:
    """Rental commands with resolved student, instrument and brand ids."""
    r = requests(t, "rent_instrument") if reqs is None else reqs
    r = r.select("seq", "received_at", "pin", "instrument", "brand")
    students = t.person.where(F.col("student_id").isNotNull())
    r = resolve_student_by_pin(t.replace(person=students), r).drop("status")
    return resolve_names_with(t, r, [("instrument", "instrument", "instrument_id"), ("brand", "brand", "brand_id")])


def _with_limit(reqs: DataFrame, keys: list[str], changes: DataFrame, out: str) -> DataFrame:
    """Add how many requests of its group may be accepted up to each request: the sum of ``more`` before it."""
    rows = reqs.withColumn("more", F.lit(None).cast("long")).unionByName(
        changes.select(*keys, "seq", F.col("more").cast("long").alias("more")), allowMissingColumns=True)
    return earlier(rows, keys, ["seq"], {out: (F.sum, "more")}).where(F.col("more").isNull()).drop("more").withColumn(
        out, F.greatest(out, F.lit(0)))


def _with_room(reqs: DataFrame, keys: list[str], limit: str, name: str) -> DataFrame:
    """Add what is known of the room for each request (seq, keys, limit, accepted: NULL while undecided).

    ``room_<name>``: it fits however the undecided ones before it end.
    ``full_<name>``: those accepted before it leave no room in any case.
    ``shut_<name>``: those accepted for certain, before it or after, fill the
    group up to its last and largest limit. Running totals are taken within
    ranges of ``seq`` and joined with the totals of the ranges before, so no
    task holds a whole group.
    """
    may, does = F.coalesce("accepted", F.lit(True)).cast("long"), F.coalesce("accepted", F.lit(False)).cast("long")
    b = reqs.withColumn("_range", F.floor(F.col("seq") / SEQ_RANGE)).withColumn("_may", may).withColumn("_does", does)
    own = Window.partitionBy(*keys, "_range").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    b = b.select("*", *(F.coalesce(F.sum(c).over(own), F.lit(0)).alias(f"{c}0") for c in ("_may", "_does")))
    # Greedy admission lets in one more per request up to the limit of that moment.
    b = b.withColumn("_spare", F.when(F.col("_may") == 1, F.col(limit) - F.col("_may0") - 1))
    b = b.withColumn("_least0", F.min("_spare").over(own))
    ranges = b.groupBy(*keys, "_range").agg(F.sum("_may").alias("_m"), F.sum("_does").alias("_d"), F.min("_spare").alias("_s"),
                                            F.max(limit).alias("_l"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    ranges = ranges.select(*keys, "_range", "_s", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}1") for c in ("_m", "_d")),
                           (F.sum("_d").over(group) >= F.max("_l").over(group)).alias(f"shut_{name}"))
    ranges = ranges.withColumn("_s1", F.min(F.col("_s") - F.col("_m1")).over(before)).drop("_s")
    b = b.join(ranges, [*keys, "_range"])
    most = F.col("_m1") + F.col("_may0") + F.least(F.lit(0), F.col("_s1"), F.col("_least0") - F.col("_m1"))
    return b.select(*reqs.columns, (most < F.col(limit)).alias(f"room_{name}"),
                    (F.col("_d1") + F.col("_does0") >= F.col(limit)).alias(f"full_{name}"), f"shut_{name}")


def _items_over_time(t: School, returned: DataFrame, again: DataFrame) -> DataFrame:
    """(item_id, pool, since): every item that is or becomes free, from which command on (-1: from the start)."""
    open_ = (t.rentals.where(F.col("return_time").isNull()).select("id", F.col("rentable_instrument_id").alias("item_id"))
             .join(returned.select(F.col("rental_id").alias("id"), F.col("seq").alias("_back")), "id", "left")
             .groupBy("item_id").agg(F.max("_back").alias("_back"), (F.count("_back") == F.count(F.lit(1))).alias("_all")))
    made = F.col(CREATED) if tracks_creation(t.rentable_instrument) else F.lit(None).cast("long")
    items = t.rentable_instrument.where(F.col("brand_id").isNotNull()).select(
        F.col("id").alias("item_id"), *POOL, made.alias("_made")).join(open_, "item_id", "left")
    free = items.where(F.coalesce("_all", F.lit(True))).select(
        "item_id", *POOL, F.coalesce(F.greatest("_made", "_back"), F.lit(-1)).cast("long").alias("since"))
    return free.unionByName(free.drop("since").join(again.select("item_id", F.col("seq").alias("since")), "item_id"))


def _numbered_by_time(items: DataFrame) -> DataFrame:
    """Items of each pool numbered by when they become free; those free from the start come first, in any order."""
    first = number_within_groups(items.where(F.col("since") < 0), POOL, ["item_id"], out="_k")
    later = items.where(F.col("since") >= 0).withColumn("_one", F.lit(1))
    offset = first.groupBy(*POOL).agg(F.count(F.lit(1)).alias("_n"))
    later = earlier(later, POOL, ["since", "item_id"], {"_k": (F.sum, "_one")}).join(offset, POOL, "left")
    return first.select("item_id", *POOL, "_k").unionByName(
        later.select("item_id", *POOL, (F.col("_k") + F.coalesce("_n", F.lit(0))).alias("_k")))


def rent_instruments(t: School, reqs: DataFrame | None = None, returned: DataFrame | None = None,
                     again: DataFrame | None = None) -> WriteResult:
    """Admit rental commands in ``seq`` order.

    Refused with ``unknown_student``, then ``quota`` (open rentals plus
    earlier acceptances reach ``max_rentables_per_student``; no limit when the
    setting is absent), then ``stock`` (no free item of exactly that
    instrument and brand), then ``no_lease`` (no lease length configured).
    An accepted command leases a free item from its arrival time for the
    configured number of calendar months. ``returned`` (seq, rental_id) names
    rentals of ``t`` that accepted return commands close: from that command on
    the student has room again and the item is free. ``again`` (seq, student_id,
    item_id) names returns of rentals that this batch itself makes. Items that
    carry the command that created them are free only for later commands.
    """
    r = rent_requests(t, reqs)
    cfg = settings_row(t).select(F.col("max_rentables_per_student").alias("_limit"),
                                 F.col("lease_duration_months").alias("_months"))
    r = cut_lineage(r.crossJoin(F.broadcast(cfg)))
    settings = cfg.first()
    if returned is None:
        returned = t.spark.createDataFrame([], "seq long, rental_id long")
    if again is None:
        again = t.spark.createDataFrame([], "seq long, student_id long, item_id long")
    open_ = t.rentals.where(F.col("return_time").isNull()).select(F.col("id").alias("rental_id"), "student_id")
    limit = settings["_limit"] if settings["_limit"] is not None else NO_LIMIT
    live = r.where(F.col("student_id").isNotNull()).select(
        "seq", "student_id", *(F.coalesce(c, F.lit(-1)).alias(c) for c in POOL))
    asking = live.select("student_id").distinct()
    quota = cut_lineage(asking.join(open_.groupBy("student_id").agg(F.count(F.lit(1)).alias("_open")), "student_id", "left")
                        .select(F.lit(-1).cast("long").alias("seq"), "student_id",
                                (F.lit(limit) - F.coalesce("_open", F.lit(0))).alias("more"))
                        .unionByName(returned.join(open_, "rental_id").select("seq", "student_id")
                                     .unionByName(again.select("seq", "student_id")).join(asking, "student_id", "left_semi")
                                     .withColumn("more", F.lit(1))))
    items = cut_lineage(_items_over_time(t, returned, again))
    stock = cut_lineage(items.groupBy(*POOL, F.col("since").alias("seq")).agg(F.count(F.lit(1)).alias("more")))

    # Without a lease length nothing is accepted.
    start = F.lit(None if settings["_months"] is not None else False).cast("boolean")
    live = _with_limit(_with_limit(live, ["student_id"], quota, "quota"), POOL, stock, "stock")
    state = cut_lineage(live.withColumn("accepted", start))
    state = state.withColumn("_open", F.col("accepted").isNull())
    while True:
        # What one test refuses no longer stands in the way of others in the next.
        room = _with_room(state, POOL, "stock", "stock").withColumn("accepted", F.when(
            F.col("accepted").isNull() & (F.col("full_stock") | F.col("shut_stock")), False).otherwise(F.col("accepted")))
        room = _with_room(room, ["student_id"], "quota", "quota")
        decided = F.when(F.col("room_quota") & F.col("room_stock"), True).when(F.col("full_quota") | F.col("shut_quota"), False)
        room = cut_lineage(room.withColumn("accepted", F.coalesce("accepted", decided)))
        if room.where("_open").isEmpty():
            break  # all were decided before, so the totals are exact
        state = room.select(live.columns + ["accepted"]).withColumn("_open", F.col("accepted").isNull())
    why = F.when(F.col("full_quota"), "quota").when(F.col("full_stock"), "stock").otherwise("no_lease")
    why = room.where(~F.col("accepted")).select("seq", why.alias("_why"))

    # The k-th acceptance of a pool takes the item that became free as the pool's k-th.
    accepted = earlier(room.where("accepted").select("seq", *POOL, F.lit(1).alias("_one")), POOL, ["seq"],
                       {"_k": (F.sum, "_one")})
    taken = accepted.join(_numbered_by_time(items), [*POOL, "_k"]).select("seq", "item_id")
    out = r.join(why, "seq", "left").join(taken, "seq", "left").withColumn(
        "_why", F.when(F.col("student_id").isNull(), F.lit("unknown_student")).otherwise(F.col("_why")))
    ok = F.col("_why").isNull()
    out = cut_lineage(out.select(
        "seq", F.when(ok, "accepted").otherwise("rejected").alias("status"), F.col("_why").alias("reason"),
        "student_id", "instrument_id", "brand_id", F.when(ok, F.col("item_id")).alias("item_id"),
        F.when(ok, F.col("received_at")).alias("time_of_rent"),
        F.when(ok, add_months_keep_time(F.col("received_at"), F.col("_months"))).alias("lease_end_time")))
    # Refused commands use up an id too, so a rental's id does not depend on what becomes of those before it.
    new = assign_ids(out.select("seq", "status", "student_id", "item_id", "time_of_rent", "lease_end_time"), "seq",
                     [(t.rentals, "id", "id")]).where(F.col("status") == "accepted")
    new = new.select("id", "student_id", F.col("item_id").alias("rentable_instrument_id"), "time_of_rent",
                     F.lit(None).cast("timestamp_ntz").alias("return_time"), "lease_end_time",
                     F.col("seq").alias(CREATED))
    return WriteResult(out, appended={"rentals": new})


def rental_stock(t: School, as_of) -> DataFrame:
    """Items in stock, rented and free per (instrument, brand), with the current monthly price."""
    open_items = (t.rentals.where(F.col("return_time").isNull())
                  .select(F.col("rentable_instrument_id").alias("id")).distinct().withColumn("_rented", F.lit(1)))
    items = t.rentable_instrument.join(open_items, "id", "left")
    g = items.groupBy("instrument_id", "brand_id").agg(F.count(F.lit(1)).alias("total"),
                                                       F.count("_rented").alias("rented"))
    g = g.withColumn("free", F.col("total") - F.col("rented")).withColumn("_day", F.to_date(ts_lit(as_of)))
    g = rental_price_on(t, g, "_day")
    return g.select("instrument_id", "brand_id", "total", "rented", "free", F.col("amount").alias("price"))


def overdue_rentals(t: School, as_of) -> DataFrame:
    """Open rentals whose lease ended before ``as_of``, with whole days overdue."""
    a = ts_lit(as_of)
    r = t.rentals.where(F.col("return_time").isNull() & F.col("lease_end_time").isNotNull()
                        & (F.col("lease_end_time") < a) & (F.col("time_of_rent") <= a))
    diff = F.date_diff(F.to_date(a), F.to_date("lease_end_time")) - F.when(
        F.date_format(a, "HH:mm:ss.SSSSSS") < F.date_format("lease_end_time", "HH:mm:ss.SSSSSS"), 1).otherwise(0)
    return r.select(F.col("id").alias("rental_id"), "student_id", F.col("rentable_instrument_id").alias("item_id"),
                    "lease_end_time", diff.cast("int").alias("days_overdue"))


def rental_charges(t: School, as_of) -> DataFrame:
    """One charge per rental and calendar month it touches until return or ``as_of``, at that month's price.

    A rental still open, or returned after ``as_of``, runs to ``as_of``'s
    month. The charge day is the later of the month's first day and the rent
    date; the price is the current rental version valid on that day.
    """
    a = ts_lit(as_of)
    r = t.rentals.where(F.col("time_of_rent") <= a)
    end = F.when(F.col("return_time").isNull() | (F.col("return_time") > a), a).otherwise(F.col("return_time"))
    r = r.withColumn("_end", end).where(F.col("_end") >= F.col("time_of_rent"))
    first = F.trunc(F.to_date("time_of_rent"), "month")
    last = F.trunc(F.to_date("_end"), "month")
    m = r.select(F.col("id").alias("rental_id"), "student_id", "rentable_instrument_id", "time_of_rent",
                 F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    m = m.withColumn("_day", F.greatest(F.col("month"), F.to_date("time_of_rent")))
    items = t.rentable_instrument.select(F.col("id").alias("rentable_instrument_id"), "instrument_id")
    m = m.join(items, "rentable_instrument_id", "left")
    m = rental_price_on(t, m, "_day")
    return m.select("rental_id", "student_id", "month", "price_id", "amount")
