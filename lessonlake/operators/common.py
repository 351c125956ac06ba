"""Small building blocks used by many operators: literals, dimensions, requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import rtrim_blanks
from ..sources.tables import School

DIMENSION_KINDS = ("course_type", "skill_level", "instrument", "genre", "brand")


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or ISO text, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)[:10]).cast("date")


def dimension(t: School, kind: str, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """(id, name) of one dimension kind.

    ``dimension_entry`` is a fixed lookup table of a few dozen rows, so it is
    broadcast explicitly: every join against it stays a map-side lookup.
    """
    d = t.dimension_entry.where(F.col("kind") == kind).select(
        F.col("id").alias(id_col), F.col("name").alias(name_col))
    return F.broadcast(d)


def resolve_names_with(t: School, df: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Resolve several name columns: ``pairs`` of (text column, dimension kind, output id column).

    Names match only by exact equality, case and blanks counting; a NULL or
    unknown name gives a NULL id. The row count never changes because
    dimension names are unique per kind.
    """
    for text_col, kind, out_col in pairs:
        d = dimension(t, kind, out_col, f"_name_{out_col}")
        df = df.join(d, df[text_col] == d[f"_name_{out_col}"], "left").drop(f"_name_{out_col}")
    return df


def requests(t: School, *actions: str) -> DataFrame:
    """Front-desk commands of the given actions, one row per ``seq``.

    A re-delivered command is an exact copy of its first delivery, so any one
    row per ``seq`` is the command. The de-duplication is one hash
    aggregation on ``seq`` with map-side pre-aggregation.
    """
    r = t.request_log
    if actions:
        r = r.where(F.col("action").isin(list(actions)))
    return r.dropDuplicates(["seq"])


def students_by_pin(t: School) -> DataFrame:
    """(pin_key, student_id) for identity numbers that name exactly one person with a student id."""
    p = t.person.where(F.col("student_id").isNotNull()).select(
        rtrim_blanks("personal_identity_number").alias("pin_key"), "student_id")
    return (p.groupBy("pin_key")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("student_id").alias("student_id"))
            .where(F.col("_n") == 1).drop("_n"))


def deal_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by key to ``spark.sql.shuffle.partitions`` tasks.

    Adaptive execution merges partitions up to a size in compressed bytes. Ids
    compress so well that one task would then sort and hash millions of rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def settings_row(t: School) -> DataFrame:
    """The business limits as one row of named integer columns (NULL when a key is absent)."""
    keys = ["max_rentables_per_student", "min_siblings_for_discount", "lease_duration_months"]
    c = t.system_configuration
    return c.agg(*[F.max(F.when(F.col("config_key") == k, F.col("config_value"))).alias(k) for k in keys])


def distinct_students(t: School) -> DataFrame:
    return t.person.where(F.col("student_id").isNotNull()).select("student_id").distinct()


def status_reason(checks: list[tuple[Column, str]], accepted: str = "accepted",
                  rejected: str = "rejected") -> tuple[Column, Column]:
    """(status, reason) columns from ordered (failure condition, reason) checks: the first failing wins."""
    reason = None
    for cond, name in checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    reason = reason.otherwise(F.lit(None).cast("string"))
    status = F.when(reason.isNull(), F.lit(accepted)).otherwise(F.lit(rejected))
    return status, reason


# Rows added while a whole command log is applied carry the seq of the command that created them, so a
# command only sees rows made by commands before it. Stored rows have no such column (always visible).
CREATED = "_created_seq"
# Beside a person's instruments: for each, the seq of the command that added it, NULL if it was stored before.
SKILLED = "_skilled_seq"


def tracks_creation(df: DataFrame) -> bool:
    return CREATED in df.columns


def visible_to(seq_col: str = "seq") -> Column:
    """Join condition part: the looked-up row existed when the command ``seq_col`` was decided."""
    return F.col(CREATED).isNull() | (F.col(CREATED) < F.col(seq_col))
