"""Structured Streaming jobs over the command log and the booking table.

A table is read as a file stream with its declared schema, from a single
file, several files or a folder of part files. Every job keeps its progress in a checkpoint folder, so a stopped
query resumes where it left off; sinks are either Spark's exactly-once file
sink or idempotent per-batch writes keyed by the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..functions.expressions import hour_floor
from ..operators.ingest import assign_ids
from ..operators.rentals import ADMISSION_COLUMNS, rent_instruments
from ..sources.storage import session_settings
from ..sources.tables import SCHEMAS, School

# Spark's own store keeps all state in the executors' heaps, even for a while after a query has ended.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over one table in ``source_dir``: all its Parquet files, or folders of part files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that holds its state on disk, unless the session names a state store.

    A query takes the session's settings as they are at its start. One that
    resumes keeps the state store it began with.
    """
    with session_settings(spark, {k: v for k, v in STATE_ON_DISK.items() if spark.conf.get(k, None) is None}):
        return writer.start()


def dedup_commands(commands: DataFrame) -> DataFrame:
    """Each command once: re-deliveries repeat ``seq`` and ``received_at`` exactly.

    There is no watermark, since it would drop commands that arrive very late.
    The state keeps two numbers per command.
    """
    return commands.dropDuplicates(["seq", "received_at"])


def start_request_dedup(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Write the de-duplicated log (seq, received_at, action) with the exactly-once file sink."""
    s = dedup_commands(read_stream(spark, source_dir, "request_log")).select("seq", "received_at", "action")
    w = s.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _start(spark, w)


def _changelog_writer(path: str):
    """foreachBatch sink: each batch's updated rows go to ``batch=<id>``; a replayed batch overwrites itself."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row per key over all batches of a changelog written by ``_changelog_writer``."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return log.join(latest, keys + ["batch"], "left_semi").drop("batch")


def start_request_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Commands per action and hour of arrival, kept current in update mode.

    The count groups by the truncated hour, not by an event-time window, so
    a command counts in its own hour however late it arrives; the state is
    one row per (action, hour).
    """
    s = dedup_commands(read_stream(spark, source_dir, "request_log"))
    counts = (s.groupBy("action", hour_floor("received_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("commands")))
    return _start(spark, counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(out_dir))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True))


def start_session_bookings(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Running booking totals per session: rows, distinct students, first and last booking time.

    The distinct students are kept as a set per session in the aggregation
    state; a session holds a bounded number of students.
    """
    s = read_stream(spark, source_dir, "student_booking")
    agg = s.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("booking_rows"), F.collect_set("student_id").alias("_students"),
        F.min("booked_at").alias("first_booked_at"), F.max("booked_at").alias("last_booked_at"))
    agg = agg.select("session_id", "booking_rows", F.size("_students").cast("long").alias("students"),
                     "first_booked_at", "last_booked_at")
    return _start(spark, agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(out_dir))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True))


def start_rental_admission(t: School, source_dir: str, out_dir: str, checkpoint: str,
                           max_delay_days: int = 7) -> StreamingQuery:
    """Decide rental commands from the stream in call order despite late arrivals.

    Arrived rental commands are kept in ``<out_dir>/pending``. A command is
    decided once every command before it in ``seq`` order must have arrived:
    all commands that arrived more than ``max_delay_days`` before the newest
    arrival bound the seq frontier. Decisions use the batch admission over
    the stored rentals plus all earlier acceptances, so they equal the batch
    result. A command that arrives even later is decided all the same, and the
    decisions after it are made anew. ``flush_rental_admission`` decides the
    rest when the log ends.
    """
    spark = t.spark
    s = dedup_commands(read_stream(spark, source_dir, "request_log")).where(F.col("action") == "rent_instrument")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/pending/batch={batch_id}")
        _decide(t, out_dir, max_delay_days, final=False)

    return _start(spark, s.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return None
        raise


def _decisions(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The last decision on each command, with the run that made it."""
    decided = _read_or_none(spark, f"{out_dir}/decided")
    if decided is None:
        return None
    last = decided.groupBy("seq").agg(F.max("run").alias("run"))
    return decided.join(last, ["seq", "run"], "left_semi").dropDuplicates(["seq"])


def _decide(t: School, out_dir: str, max_delay_days: int, final: bool) -> None:
    """Decide all commands up to the frontier from the first undecided one on."""
    spark = t.spark
    pending = _read_or_none(spark, f"{out_dir}/pending")
    if pending is None:
        return
    pending = pending.drop("batch").dropDuplicates(["seq"])
    decided = _decisions(spark, out_dir)
    ready = pending
    if not final:
        newest = pending.agg(F.max("received_at")).first()[0]
        cutoff = F.lit(str(newest)).cast("timestamp_ntz") - F.expr(f"INTERVAL {max_delay_days} DAYS")
        frontier = pending.where(F.col("received_at") <= cutoff).agg(F.max("seq")).first()[0]
        done = decided.agg(F.max("seq")).first()[0] if decided is not None else None
        reached = [x for x in (frontier, done) if x is not None]
        if not reached:
            return
        ready = pending.where(F.col("seq") <= max(reached))
    fresh = ready if decided is None else ready.join(decided.select("seq"), "seq", "left_anti")
    start = fresh.agg(F.min("seq")).first()[0]
    if start is None:
        return
    earlier, run = t.rentals, 0
    if decided is not None:
        run = decided.agg(F.max("run")).first()[0] + 1
        acc = decided.where((F.col("status") == "accepted") & (F.col("seq") < start))
        earlier = earlier.unionByName(acc.select(
            F.col("seq").alias("id"), "student_id", F.col("item_id").alias("rentable_instrument_id"), "time_of_rent",
            F.lit(None).cast("timestamp_ntz").alias("return_time"), "lease_end_time"))
    res = rent_instruments(t.replace(rentals=earlier), reqs=ready.where(F.col("seq") >= start))
    res.outcome.select(*ADMISSION_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/decided/run={run}")


def flush_rental_admission(t: School, out_dir: str) -> DataFrame:
    """Decide every command still held back (the log has ended), append the accepted rentals, return all decisions.

    The new rentals go to ``<out_dir>/rentals`` with ids above every stored
    rental id, in seq order; a repeated flush rewrites that folder from the
    same decisions, so it appends nothing twice.
    """
    _decide(t, out_dir, 0, final=True)
    decided = _decisions(t.spark, out_dir).select(*ADMISSION_COLUMNS)
    acc = decided.where(F.col("status") == "accepted")
    new = assign_ids(acc.select("seq", "student_id", "item_id", "time_of_rent", "lease_end_time"), "seq",
                     [(t.rentals, "id", "id")])
    (new.select("id", "student_id", F.col("item_id").alias("rentable_instrument_id"), "time_of_rent",
                F.lit(None).cast("timestamp_ntz").alias("return_time"), "lease_end_time")
     .write.mode("overwrite").parquet(f"{out_dir}/rentals"))
    return decided
