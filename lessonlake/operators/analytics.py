"""Approximate statistics and learned scores over the school's history.

Sketches (HyperLogLog for distinct counts, the Greenwald-Khanna summary
behind ``percentile_approx``) merge partial states across partitions, so
they need one small shuffle of sketch states instead of all distinct values.
The two models use Spark ML pipelines trained on the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import School
from .common import dimension, ts_lit

# Log2 of the HyperLogLog sketch size: 2^16 buckets give a relative standard
# error of about 0.4%, so every monthly estimate stays well inside 2%.
HLL_LG_K = 16
# Rank accuracy of the quantile summary: 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_active_students(t: School) -> DataFrame:
    """Approximate distinct students with a booked session per calendar month of the session start."""
    s = t.lesson_session.select(F.col("id").alias("session_id"), "start_time")
    b = t.student_booking.select("session_id", "student_id").join(s, "session_id", "inner")
    return (b.groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("student_id", HLL_LG_K)).cast("double")
                 .alias("active_students"))
            .orderBy("month"))


def approx_booking_lead_quantiles(t: School) -> DataFrame:
    """Approximate median, 90th and 99th percentile of booking lead time in hours, per course type."""
    s = t.lesson_session.select(F.col("id").alias("session_id"), "start_time", "course_type_id")
    b = t.student_booking.where(F.col("booked_at").isNotNull()).join(s, "session_id", "inner")
    lead = F.timestamp_diff("MICROSECOND", F.col("booked_at"), F.col("start_time")) / F.lit(3_600_000_000.0)
    b = b.withColumn("lead_hours", lead).join(dimension(t, "course_type", "course_type_id", "course_type"),
                                              "course_type_id", "inner")
    q = F.percentile_approx("lead_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (b.groupBy("course_type").agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
            .select("course_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "n"))


def _ensemble_features(t: School) -> DataFrame:
    s = t.lesson_session.select(F.col("id").alias("session_id"), "start_time")
    d = t.lesson_detail.where(F.col("kind") == "ensemble").select("session_id", "genre_id", "max_nr_of_students")
    e = s.join(d, "session_id").join(dimension(t, "genre", "genre_id", "genre"), "genre_id", "left")
    b = t.student_booking.groupBy("session_id").agg(F.count_distinct("student_id").alias("students"))
    return (e.join(b, "session_id", "left").withColumn("students", F.coalesce("students", F.lit(0)).cast("double"))
            .withColumn("weekday", F.dayofweek("start_time")).withColumn("hour", F.hour("start_time"))
            .withColumn("capacity", F.coalesce("max_nr_of_students", F.lit(0)).cast("double")))


def forecast_ensemble_demand(t: School, as_of) -> DataFrame:
    """Predicted bookings of every ensemble starting at or after ``as_of``.

    A gradient-boosted regression on genre, weekday, hour and capacity is
    trained on the ensembles that started before ``as_of``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    f = _ensemble_features(t).withColumn("genre", F.coalesce("genre", F.lit("unknown")))
    past = f.where(F.col("start_time") < ts_lit(as_of))
    future = f.where(F.col("start_time") >= ts_lit(as_of))
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="genre", outputCol="genre_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["genre_ix"], outputCols=["genre_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["genre_vec", "weekday", "hour", "capacity"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="students", maxIter=30, maxDepth=4, seed=7),
    ])
    model = pipe.fit(past)
    pred = model.transform(future)
    return pred.select("session_id", "start_time", "genre", F.col("capacity").cast("int").alias("max_nr_of_students"),
                       F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_students"))


def rental_return_risk(t: School, as_of) -> DataFrame:
    """Score open rentals by the learned chance of being returned after the lease ends.

    A logistic regression is trained on closed rentals (label: returned
    after ``lease_end_time``) with the lease length, the instrument, the
    rent month and the student's number of earlier rentals as features. A
    rental whose lease has already ended is certain to be late: its risk is 1.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import Window

    items = t.rentable_instrument.select(F.col("id").alias("rentable_instrument_id"), "instrument_id")
    r = t.rentals.where(F.col("time_of_rent") <= ts_lit(as_of)).join(items, "rentable_instrument_id", "left")
    w = Window.partitionBy("student_id").orderBy("time_of_rent", "id")
    r = (r.withColumn("earlier_rentals", (F.row_number().over(w) - 1).cast("double"))
         .withColumn("lease_months", F.coalesce(F.months_between("lease_end_time", "time_of_rent"), F.lit(12.0)))
         .withColumn("rent_month", F.month("time_of_rent").cast("double"))
         .withColumn("instrument_ix", F.coalesce("instrument_id", F.lit(0)).cast("double")))
    closed = r.where(F.col("return_time").isNotNull() & (F.col("return_time") <= ts_lit(as_of))).withColumn(
        "label", (F.col("lease_end_time").isNotNull() & (F.col("return_time") > F.col("lease_end_time"))).cast("double"))
    open_ = r.where(F.col("return_time").isNull() | (F.col("return_time") > ts_lit(as_of)))
    pipe = Pipeline(stages=[
        OneHotEncoder(inputCols=["instrument_ix"], outputCols=["instrument_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["instrument_vec", "lease_months", "rent_month", "earlier_rentals"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(closed)
    scored = model.transform(open_)
    return scored.select(F.col("id").alias("rental_id"), "student_id", F.col("rentable_instrument_id").alias("item_id"),
                         "lease_end_time", F.when(F.col("lease_end_time") < ts_lit(as_of), 1.0)
                         .otherwise(vector_to_array("probability")[1]).alias("late_return_risk"))
