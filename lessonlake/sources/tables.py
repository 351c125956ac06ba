"""Typed access to the school tables stored as Parquet.

Every table is read with an explicit schema, so a file with a drifted type
fails at read time instead of silently changing a report. Reads are lazy:
nothing is scanned until an operator's result is acted on, and Catalyst
prunes the columns and pushes the filters of each plan into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()
MONEY = T.DecimalType(12, 2)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "dimension_entry": _schema(("id", L), ("kind", S), ("name", S)),
    "system_configuration": _schema(("config_key", S), ("config_value", I)),
    "price_list": _schema(
        ("id", L), ("list_kind", S), ("course_type_id", L), ("instrument_id", L),
        ("skill_level_id", L), ("price", MONEY), ("valid_start_time", D),
        ("valid_end_time", D), ("transaction_start_time", TS), ("transaction_end_time", TS),
    ),
    "person": _schema(
        ("id", L), ("personal_identity_number", S), ("first_name", S), ("last_name", S),
        ("street", S), ("zip", S), ("city", S), ("phone", S), ("email", S),
        ("student_id", L), ("instructor_id", L), ("instrument_ids", T.ArrayType(L)),
    ),
    "contact_link": _schema(
        ("contact_person_id", L), ("student_id", L), ("relation", S), ("first_name", S),
        ("last_name", S), ("phone", S), ("email", S),
    ),
    "sibling": _schema(("sibling_1", L), ("sibling_2", L)),
    "lesson_session": _schema(
        ("id", L), ("course_type_id", L), ("instructor_id", L), ("start_time", TS), ("end_time", TS),
    ),
    "lesson_detail": _schema(
        ("id", L), ("session_id", L), ("kind", S), ("instrument_id", L), ("skill_level_id", L),
        ("genre_id", L), ("min_nr_of_students", I), ("max_nr_of_students", I),
    ),
    "student_booking": _schema(("student_id", L), ("session_id", L), ("booked_at", TS)),
    "rentable_instrument": _schema(("id", L), ("instrument_id", L), ("brand_id", L)),
    "rentals": _schema(
        ("id", L), ("student_id", L), ("rentable_instrument_id", L), ("time_of_rent", TS),
        ("return_time", TS), ("lease_end_time", TS),
    ),
    "request_log": _schema(
        ("seq", L), ("received_at", TS), ("action", S), ("pin", S), ("first_name", S),
        ("last_name", S), ("street", S), ("zip", S), ("city", S), ("phone", S), ("email", S),
        ("instrument", S), ("skill", S), ("genre", S), ("brand", S), ("course_type", S),
        ("start_time", S), ("end_time", S), ("min_students", I), ("max_students", I),
        ("quantity", I), ("price", S), ("contact_first_name", S), ("contact_last_name", S),
        ("relation", S), ("instruments", T.ArrayType(S)), ("rental_id", L),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one school table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class School:
    """A bundle of the school's tables as lazy DataFrames.

    Tables come from a Parquet folder (``School.load``) or are handed in
    directly (``School(spark, person=df, ...)``), which is how jobs pass on
    new table versions and how tests feed small invented tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "School":
        return cls(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            if self.data_dir is None:
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **frames: DataFrame) -> "School":
        """A new bundle sharing every table except the ones given."""
        merged = {n: self.table(n) for n in self._frames}
        merged.update(frames)
        out = School(self.spark, self.data_dir, **merged)
        return out
