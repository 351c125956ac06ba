"""School tables that grow: exported files plus the parts that jobs append to them.

Each run of a job writes its rows into a folder of its own and is committed
last, by one row in the list of commits. Readers see committed runs only, so
an interrupted run leaves no trace, and a repeated one starts afresh. The
commands that a run decided are kept with it: the same job takes them no
second time, and a further run with nothing new adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators.common import requests
from ..operators.ingest import WriteResult, discover_siblings
from ..sources.tables import SCHEMAS, School

COMMIT = "run string, job string, appended array<string>, replaced array<string>, commands boolean"


class Store:
    """The tables of the ``exported`` folder together with what jobs added below ``folder``."""

    def __init__(self, spark: SparkSession, exported: str, folder: str):
        self.spark, self.exported, self.folder = spark, exported, folder.rstrip("/")

    def commits(self) -> list[Row]:
        """All committed runs, oldest first."""
        try:
            return self.spark.read.schema(COMMIT).parquet(f"{self.folder}/commits").orderBy("run").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _read(self, name: str, runs: list[Row]) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(*(f"{self.folder}/{c.run}/{name}" for c in runs))

    def school(self) -> School:
        """The current tables: the last whole version of each with all rows appended since."""
        t, commits = School.load(self.spark, self.exported), self.commits()
        frames = {}
        for name in {n for c in commits for n in [*c.appended, *c.replaced]}:
            whole = max((i for i, c in enumerate(commits) if name in c.replaced), default=-1)
            frames[name] = t.table(name) if whole < 0 else self._read(name, [commits[whole]])
            added = [c for c in commits[whole + 1:] if name in c.appended]
            if added:
                frames[name] = frames[name].unionByName(self._read(name, added))
        return t.replace(**frames)

    def apply(self, job: str, decide: Callable[[School], WriteResult]) -> DataFrame:
        """Run ``decide`` on the current tables and all commands new to ``job``; append and commit what it adds.

        Returns the outcome per command. Refused commands are kept as received,
        with status and reason, in the run's ``quarantine``.
        """
        t = self.school()
        decided = [f"{self.folder}/{c.run}/decided" for c in self.commits() if c.job == job and c.commands]
        if decided:
            t = t.replace(request_log=t.request_log.join(self.spark.read.parquet(*decided), "seq", "left_anti"))
        result = decide(t)
        run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f-") + uuid.uuid4().hex[:8]
        for name, rows in {**result.appended, **result.tables}.items():
            rows.select(*SCHEMAS[name].names).write.mode("error").parquet(f"{self.folder}/{run}/{name}")
        commands = {"seq", "status"} <= set(result.outcome.columns)
        if commands:
            result.outcome.select("seq").write.mode("error").parquet(f"{self.folder}/{run}/decided")
            refused = result.outcome.where(F.col("status") == "rejected").select("seq", "status", "reason")
            refused.join(requests(t), "seq").write.mode("error").parquet(f"{self.folder}/{run}/quarantine")
        self.spark.createDataFrame([(run, job, list(result.appended), list(result.tables), commands)], COMMIT).coalesce(
            1).write.mode("append").parquet(f"{self.folder}/commits")
        return result.outcome

    def discover_siblings(self) -> DataFrame:
        """Add the sibling pairs that are not stored yet; after the first time, only those of students added since."""
        commits = self.commits()
        last = max((i for i, c in enumerate(commits) if c.job == "discover_siblings"), default=-1)
        since = commits[last + 1:]
        if last < 0 or any("person" in c.replaced for c in since):
            return self.apply("discover_siblings", discover_siblings)
        runs = [c for c in since if "person" in c.appended]
        new = (self._read("person", runs) if runs else self.school().person.limit(0)).where(F.col("student_id").isNotNull())
        return self.apply("discover_siblings", lambda t: discover_siblings(t, new))
