"""Streaming jobs: restarts write nothing twice and the results equal the batch answers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from lessonlake.operators.rentals import rent_instruments
from lessonlake.plans.jobs import stream_request_counts_job, stream_session_bookings_job
from lessonlake.sources.tables import School
from lessonlake.streaming import commands


def test_dedup_stream_restart_writes_nothing_twice(spark, sf0001):
    run = tempfile.mkdtemp(prefix="lessonlake-dedup-")
    for _ in range(3):
        commands.start_request_dedup(spark, sf0001, f"{run}/out", f"{run}/cp").awaitTermination()
    out = spark.read.schema("seq long, received_at timestamp_ntz, action string").parquet(f"{run}/out")
    log = spark.read.parquet(f"{sf0001}/request_log.parquet").select("seq", "received_at", "action").distinct()
    assert out.count() == out.select("seq").distinct().count() == log.count()
    assert out.exceptAll(log).count() == 0


def test_counts_and_bookings_streams_equal_batch(spark, sf0001):
    run = tempfile.mkdtemp(prefix="lessonlake-counts-")
    for _ in range(2):
        commands.start_request_counts(spark, sf0001, f"{run}/c", f"{run}/ccp").awaitTermination()
        commands.start_session_bookings(spark, sf0001, f"{run}/b", f"{run}/bcp").awaitTermination()
    counts = commands.read_changelog(spark, f"{run}/c", ["action", "hour"])
    log = spark.read.parquet(f"{sf0001}/request_log.parquet")
    want = (log.select("seq", "action", F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour"))
            .distinct().groupBy("action", "hour").agg(F.count("seq").alias("commands")))
    assert counts.exceptAll(want).count() == 0 and want.exceptAll(counts).count() == 0
    b = commands.read_changelog(spark, f"{run}/b", ["session_id"])
    sb = spark.read.parquet(f"{sf0001}/student_booking.parquet")
    want_b = sb.groupBy("session_id").agg(F.count(F.lit(1)).alias("booking_rows"),
                                          F.count_distinct("student_id").alias("students"),
                                          F.min("booked_at").alias("first_booked_at"),
                                          F.max("booked_at").alias("last_booked_at"))
    assert b.exceptAll(want_b).count() == 0 and want_b.exceptAll(b).count() == 0


def test_late_commands_are_kept_counted_and_decided(spark, sf0001):
    """The log comes in three parts, the last of which holds early commands; the streams stop after each."""
    run = tempfile.mkdtemp(prefix="lessonlake-late-")
    source = f"{run}/in"
    Path(source).mkdir()
    t = School.load(spark, sf0001)
    log = t.request_log.withColumn("received_at", F.when(F.col("seq") % 3 == 1, F.expr(
        "received_at + interval 40 days")).otherwise(F.col("received_at")))
    for part in (1, 2, 0):
        log.where(F.col("seq") % 3 == part).coalesce(1).write.parquet(f"{run}/parts/{part}")
        file, = Path(run, "parts", str(part)).glob("part-*.parquet")
        shutil.copy(file, Path(source, f"request_log{part}.parquet"))
        commands.start_request_dedup(spark, source, f"{run}/out", f"{run}/cp").awaitTermination()
        commands.start_request_counts(spark, source, f"{run}/c", f"{run}/ccp").awaitTermination()
        commands.start_rental_admission(t, source, f"{run}/r", f"{run}/rcp").awaitTermination()
    distinct = log.select("seq").distinct().count()
    out = spark.read.schema("seq long, received_at timestamp_ntz, action string").parquet(f"{run}/out")
    assert out.count() == distinct
    assert commands.read_changelog(spark, f"{run}/c", ["action", "hour"]).agg(F.sum("commands")).first()[0] == distinct
    want = rent_instruments(t.replace(request_log=log)).outcome.drop("item_id")
    found = commands.flush_rental_admission(t, f"{run}/r").select(*want.columns)
    assert set(map(tuple, found.collect())) == set(map(tuple, want.collect()))


def _as_folder(spark, exported, table) -> str:
    """The table as a folder of part files, beside another table."""
    source = tempfile.mkdtemp(prefix="lessonlake-parts-")
    for name in (table, "sibling"):
        spark.read.parquet(f"{exported}/{name}.parquet").repartition(3).write.parquet(f"{source}/{name}.parquet")
    return source


def test_rental_admission_reads_a_folder_of_part_files(spark, sf0001):
    source, run, t = _as_folder(spark, sf0001, "request_log"), tempfile.mkdtemp(prefix="lessonlake-run-"), School.load(spark, sf0001)
    commands.start_rental_admission(t, source, f"{run}/r", f"{run}/cp").awaitTermination()
    found = commands.flush_rental_admission(t, f"{run}/r").select("seq").collect()
    want = t.request_log.where(F.col("action") == "rent_instrument").select("seq").distinct().collect()
    assert want and sorted(found) == sorted(want)


def test_request_counts_read_a_folder_of_part_files(spark, sf0001):
    found = stream_request_counts_job(spark, _as_folder(spark, sf0001, "request_log"))
    assert found.agg(F.sum("commands")).first()[0] == School.load(spark, sf0001).request_log.select("seq").distinct().count()


def test_session_bookings_read_a_folder_of_part_files(spark, sf0001):
    found = stream_session_bookings_job(spark, _as_folder(spark, sf0001, "student_booking"))
    assert found.agg(F.sum("booking_rows")).first()[0] == School.load(spark, sf0001).student_booking.count()


def test_state_of_streams_is_held_on_disk(spark, sf0001):
    run, setting = tempfile.mkdtemp(prefix="lessonlake-state-"), "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    for start, name in ((commands.start_session_bookings, "b"), (commands.start_request_dedup, "d")):
        query = start(spark, sf0001, f"{run}/{name}", f"{run}/{name}cp")
        query.awaitTermination()
        states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
        assert states and all(any(m.startswith("rocksdb") for m in state["customMetrics"]) for state in states)
    assert spark.conf.get(setting, None) == before
