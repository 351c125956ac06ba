"""Dense numbering of rows without funnelling a big group through one task.

A ``row_number`` over a window partitioned by a hot key sorts that whole
group in one task, and a global ``row_number`` uses a single partition. Both
helpers here number rows inside small sub-groups (salted or range buckets)
and add offsets computed on the tiny table of sub-group counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "pos",
                         size_out: str | None = None, salt_buckets: int = 64) -> DataFrame:
    """Give each row a distinct 0-based ``out`` in 0..n-1 within its group (an arbitrary bijection).

    Rows are spread over ``salt_buckets`` sub-groups by a hash of
    ``order_cols``, numbered inside each, and shifted by the sizes of the
    sub-groups before them. ``size_out`` optionally adds the group size n.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order_cols), F.lit(salt_buckets)))
    w = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    salted = salted.withColumn("_rn", F.row_number().over(w) - 1)
    counts = salted.groupBy(*group_cols, "_salt").agg(F.count(F.lit(1)).alias("_cnt"))
    wo = Window.partitionBy(*group_cols).orderBy("_salt")
    offs = counts.withColumn("_off", F.coalesce(
        F.sum("_cnt").over(wo.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if size_out:
        offs = offs.withColumn(size_out, F.sum("_cnt").over(Window.partitionBy(*group_cols)))
    offs = offs.drop("_cnt")
    joined = salted.join(offs, [*group_cols, "_salt"], "inner") if group_cols else salted.join(offs, ["_salt"])
    return joined.withColumn(out, (F.col("_off") + F.col("_rn")).cast("long")).drop("_salt", "_rn", "_off")


def number_in_order(df: DataFrame, order_col: str, out: str = "pos", bucket_width: int = 1 << 20) -> DataFrame:
    """Give each row its 0-based rank by ``order_col`` (unique, non-null integers) over the whole table.

    Rows are bucketed by ``order_col div bucket_width``; ranks inside a
    bucket come from a window per bucket, and bucket offsets from a running
    sum over the small table of bucket counts.
    """
    b = df.withColumn("_bkt", F.floor(F.col(order_col) / F.lit(bucket_width)))
    b = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_bkt").orderBy(order_col)) - 1)
    counts = b.groupBy("_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    offs = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_cnt")
    return (b.join(offs, "_bkt").withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_bkt", "_rn", "_off"))


def prefix_sums(df: DataFrame, order_col: str, size_col: str, out: str = "offset",
                bucket_width: int = 1 << 20) -> DataFrame:
    """Add ``out``: the sum of ``size_col`` over all rows with a smaller ``order_col`` (unique integers).

    Used to hand out consecutive id ranges in call order: a row of size n
    owns ids ``base + offset .. base + offset + n - 1``. Sums run inside
    ``order_col`` range buckets and are shifted by the running totals of the
    buckets before, so no window spans the whole table.
    """
    b = df.withColumn("_bkt", F.floor(F.col(order_col) / F.lit(bucket_width)))
    w = Window.partitionBy("_bkt").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.coalesce(F.sum(size_col).over(w), F.lit(0)))
    totals = b.groupBy("_bkt").agg(F.sum(size_col).alias("_tot"))
    offs = totals.withColumn("_boff", F.coalesce(F.sum("_tot").over(
        Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_tot")
    return (b.join(offs, "_bkt").withColumn(out, (F.col("_boff") + F.col("_in")).cast("long"))
            .drop("_bkt", "_in", "_boff"))


def earlier(df: DataFrame, keys: list[str], order_cols: list, totals: dict[str, tuple],
            bucket_width: int = 1 << 12) -> DataFrame:
    """Add running totals over the rows that come before each row of its group.

    ``totals`` maps a new column to (aggregate function, column), for example
    ``{"n": (F.sum, "one")}``; the function must be ``F.sum``, ``F.min`` or
    ``F.max``. The first of ``order_cols`` must hold integers: rows are cut
    into ranges of it, so even a group with most of all rows is spread over
    many tasks. A total over no rows is 0 for a sum and NULL otherwise.
    """
    b = df.withColumn("_bkt", F.floor(F.col(order_cols[0]) / F.lit(bucket_width)))
    own = Window.partitionBy(*keys, "_bkt").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    before = b.groupBy(*keys, "_bkt").agg(*(f(c).alias(f"_all_{out}") for out, (f, c) in totals.items()))
    before = before.select(*keys, "_bkt", *(f(f"_all_{out}").over(ranges).alias(f"_off_{out}")
                                            for out, (f, _) in totals.items()))
    b = b.select("*", *(f(c).over(own).alias(f"_in_{out}") for out, (f, c) in totals.items())).join(
        before, [*keys, "_bkt"])
    zero = F.lit(0)
    both = {F.sum: lambda x, y: F.coalesce(x, zero) + F.coalesce(y, zero), F.min: F.least, F.max: F.greatest}
    return b.select(*df.columns, *(both[f](F.col(f"_in_{out}"), F.col(f"_off_{out}")).alias(out)
                                   for out, (f, _) in totals.items()))
