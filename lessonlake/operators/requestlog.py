"""Validation of the raw front-desk command log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import parse_time_text, price_text_valid
from ..sources.tables import School
from .common import requests

# Arguments every action needs.
REQUIRED = {
    "rent_instrument": ["pin", "instrument", "brand"],
    "return_instrument": ["rental_id"],
    "book_individual_lesson": ["pin", "instrument", "skill", "start_time", "end_time"],
    "book_group_lesson": ["pin", "instrument", "skill", "start_time"],
    "book_ensemble": ["pin", "genre", "start_time"],
    "add_student": ["pin", "first_name", "last_name", "street", "zip", "city", "phone", "email"],
    "add_instructor": ["pin", "first_name", "last_name", "street", "zip", "city", "phone", "email"],
    "add_instructor_instruments": ["first_name", "last_name", "instruments"],
    "link_contact": ["first_name", "last_name", "contact_first_name", "contact_last_name", "relation"],
    "add_group_lesson": ["instrument", "skill", "start_time", "end_time", "min_students", "max_students"],
    "add_ensemble": ["genre", "start_time", "end_time", "min_students", "max_students"],
    "add_rentable_instrument": ["instrument", "brand", "quantity"],
    "add_lesson_price": ["course_type", "price"],
    "add_rental_price": ["instrument", "price"],
}

NAME_KINDS = [("instrument", "instrument"), ("skill", "skill_level"), ("genre", "genre"), ("brand", "brand"),
              ("course_type", "course_type")]


def validate_request_log(t: School) -> DataFrame:
    """One row per distinct command: valid, or invalid with the first failing reason.

    Reasons in order: ``missing`` (a required argument is NULL), ``bad_time``,
    ``bad_price`` and ``unknown_name`` (a given name or list element is not
    exactly a dimension name of its kind). Dimension names are gathered
    into one small map per kind and broadcast, so the check is map-only.
    """
    r = requests(t)
    missing = F.lit(False)
    for action, cols in REQUIRED.items():
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        missing = missing | ((F.col("action") == action) & cond)
    bad_time = ((F.col("start_time").isNotNull() & parse_time_text("start_time").isNull())
                | (F.col("end_time").isNotNull() & parse_time_text("end_time").isNull()))
    bad_price = F.col("price").isNotNull() & ~price_text_valid("price")
    names = (t.dimension_entry.groupBy().agg(*[
        F.collect_set(F.when(F.col("kind") == k, F.col("name"))).alias(f"_{k}") for _, k in NAME_KINDS]))
    r = r.crossJoin(F.broadcast(names))
    unknown = F.lit(False)
    for col, kind in NAME_KINDS:
        unknown = unknown | (F.col(col).isNotNull() & ~F.array_contains(F.col(f"_{kind}"), F.col(col)))
    unknown = unknown | F.coalesce(F.exists("instruments", lambda x: x.isNull() | ~F.array_contains(
        F.col("_instrument"), x)), F.lit(False))
    reason = (F.when(missing, "missing").when(bad_time, "bad_time").when(bad_price, "bad_price")
              .when(unknown, "unknown_name"))
    return r.select("seq", "action", F.when(reason.isNull(), "valid").otherwise("invalid").alias("status"),
                    reason.alias("reason"))


def split_request_log(t: School, out_dir: str) -> DataFrame:
    """Write valid commands per action and the quarantine with reasons; return the verdicts."""
    v = validate_request_log(t)
    full = requests(t).join(v.drop("action"), "seq")
    full.where(F.col("status") == "valid").drop("status", "reason").write.mode("error").partitionBy("action").parquet(
        f"{out_dir}/valid")
    full.where(F.col("status") == "invalid").write.mode("error").parquet(f"{out_dir}/quarantine")
    return v
