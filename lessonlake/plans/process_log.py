"""Apply a whole batch of front-desk commands to the school tables, each as if all before it had been applied.

The actions run group by group over all commands at once, yet every command
sees only what commands with a smaller ``seq`` left behind, whatever their
action. Rows made by the batch carry the seq of the command that made them:
people, skills, lessons and rental items count only for later commands, and
registrations of students and instructors compete for an identity number.
Rentals and returns are decided together, since each frees or takes what the
other needs. Where several lessons want the same instructor, any of them may
get it. Every new table version is materialised before the next group reads
it, and all versions and the outcomes are written below the output folder.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import ingest, rentals, scheduling
from ..operators.common import requests
from ..sources.storage import cut_lineage, small_broadcasts
from ..sources.tables import SCHEMAS, School

STEPS = [
    ("add_student", partial(ingest.add_students, among_all=True)),
    ("add_instructor", partial(ingest.add_instructors, among_all=True)),
    ("add_instructor_instruments", ingest.add_instructor_instruments), ("link_contact", ingest.link_contacts),
    ("add_lesson_price", ingest.add_default_prices), ("add_lesson_price", ingest.add_skill_prices),
    ("add_lesson_price", ingest.add_instrument_prices), ("add_rental_price", ingest.add_rental_prices),
    ("add_rentable_instrument", ingest.add_stock), ("add_group_lesson", scheduling.schedule_group_lessons),
    ("add_ensemble", scheduling.schedule_ensembles), ("book_individual_lesson", scheduling.book_individual_lessons),
    ("book_group_lesson", ingest.book_group_lessons), ("book_ensemble", ingest.book_ensembles),
]


def rent_and_return(t: School) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes of all rental commands, of all return commands, and the new rentals table.

    Returns of stored rentals do not depend on the batch and come first. A
    return may also name a rental that the batch itself makes; that gives room
    to later rentals, which are then admitted anew, until nothing changes. Each
    repetition settles at least the next such return.
    """
    back = ingest.return_instruments(t)
    known = cut_lineage(back.outcome)
    unknown = known.where(F.col("reason") == "unknown_rental").select("seq")
    log = cut_lineage(requests(t, "return_instrument").join(unknown, "seq", "left_semi"))
    again = t.spark.createDataFrame([], "seq long, student_id long, item_id long")
    while True:
        rent = rentals.rent_instruments(t, returned=known.where(F.col("status") == "accepted"), again=again)
        new = cut_lineage(rent.appended["rentals"])
        own = ingest.return_instruments(t.replace(rentals=new, request_log=log))
        found = cut_lineage(own.outcome.where(F.col("status") == "accepted").select("seq", F.col("rental_id").alias("id"))
                            .join(new, "id").select("seq", "student_id", F.col("rentable_instrument_id").alias("item_id")))
        if found.exceptAll(again).isEmpty() and again.exceptAll(found).isEmpty():
            break
        again = found
    returns = known.join(unknown, "seq", "left_anti").unionByName(own.outcome)
    return rent.outcome, returns, back.tables["rentals"].unionByName(own.tables["rentals"], allowMissingColumns=True)


def process_request_log(t: School, out_dir: str) -> DataFrame:
    """Apply every command of the log; returns (seq, action, status, reason) and writes the new tables.

    New rows of each step are materialised on their own and unioned with the
    table the step read, so no step rewrites a whole table; each changed
    table is written once, at the end.
    """
    with small_broadcasts(t.spark):
        _apply_all(t, out_dir)
    return t.spark.read.parquet(f"{out_dir}/outcomes")


def _apply_all(t: School, out_dir: str) -> None:
    log = cut_lineage(requests(t))
    current = t.replace(request_log=log)
    outcomes = []
    touched: set[str] = set()
    for action, job in STEPS:
        res = job(current)
        outcomes.append(cut_lineage(res.outcome.select("seq", F.lit(action).alias("action"), "status", "reason")))
        frames = {}
        for name, rows in res.appended.items():
            frames[name] = current.table(name).unionByName(cut_lineage(rows), allowMissingColumns=True)
        for name, table in res.tables.items():
            frames[name] = table
        touched |= set(frames)
        current = current.replace(**frames)
    rented, returned, table = rent_and_return(current)
    outcomes += [cut_lineage(o.select("seq", F.lit(action).alias("action"), "status", "reason"))
                 for action, o in (("rent_instrument", rented), ("return_instrument", returned))]
    current = current.replace(rentals=table)
    touched.add("rentals")
    for name in sorted(touched):
        current.table(name).select(*SCHEMAS[name].names).write.mode("error").parquet(f"{out_dir}/{name}")
    decided = reduce(lambda a, b: a.unionByName(b), outcomes)
    # Commands no job takes (a lesson price naming an instrument but no skill, an unknown action).
    rest = (log.select("seq", "action").join(decided.select("seq"), "seq", "left_anti")
            .select("seq", "action", F.lit("rejected").alias("status"), F.lit("unsupported").alias("reason")))
    result = decided.unionByName(rest)
    result.write.mode("error").parquet(f"{out_dir}/outcomes")
