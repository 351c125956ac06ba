"""Where jobs keep stored tables and lineage cuts.

Stored outputs and iteration checkpoints live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local
temporary folder. When a local session has none (a test or a laptop), its
warehouse folder is used instead and registered as the checkpoint folder, so
``DataFrame.checkpoint()`` works too. A cluster must name one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_lessonlake_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/lessonlake/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result reliably so later rounds start from it.

    The rows are written once as Parquet to a fresh folder below the shared
    folder and read back: a lost executor cannot take the intermediate
    result with it, the plan of the next round does not grow with every
    round before it, and the read-back carries file statistics that let
    adaptive execution size the joins of the next round. (A reliable
    ``checkpoint()`` would compute the rows twice: once for the action and
    once for the checkpoint write.)
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/lessonlake/_rounds/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Within it, the session has these settings; afterwards it has its own again."""
    # The value set in this session, or None where Spark's default holds.
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
#: Follows the other unless it is set.
ADAPTIVE_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@contextmanager
def small_broadcasts(spark: SparkSession, most: int = 1 << 20) -> Iterator[None]:
    """Within it, joins broadcast tables of up to ``most`` bytes only, or fewer where the session says so.

    A broadcast table passes through the driver. One join may well send it 10 MB,
    but a job of hundreds of joins would send gigabytes. Only for jobs that run
    all their queries inside, since a lazy result is planned when it is used.
    """
    def size(text: str) -> int:
        number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)i?b?", text.strip().lower()).groups()
        return int(number) << 10 * " kmgtp".index(unit or " ")

    now = {BROADCAST_LIMIT: spark.conf.get(BROADCAST_LIMIT), ADAPTIVE_LIMIT: spark.conf.get(ADAPTIVE_LIMIT, None)}
    with session_settings(spark, {k: str(most) for k, v in now.items() if v is not None and size(v) > most}):
        yield
