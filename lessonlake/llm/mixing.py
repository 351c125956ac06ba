"""Mixing the sources of a corpus to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlake.llm.tables import narrow
from lessonlake.sources.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target) from (source, size): how many words the mix takes from each source.

    Sources in code point order, null last, have the given weights in turn and
    share ``share`` times all words in proportion. No source gives more than
    ``most`` times its words; what is over goes to the others by weight. So a
    source gets its weight times one common level, or its limit: the level is
    the highest one that any split into limited and free sources yields.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    plan = (totals.withColumn("_w", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
            .withColumn("_limit", most * F.col("source_size")))
    limited_first = Window.orderBy(F.col("_limit") / F.col("_w"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("_limit").over(limited_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    free = F.sum("_w").over(limited_first.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    plan = plan.withColumn("_level", (share * F.sum("source_size").over(everything) - before) / free)
    return (plan.withColumn("target", F.least(F.col("_w") * F.max("_level").over(everything), F.col("_limit")))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) with size, source_size, target and copies.

    copies says how often the mix holds the document: the whole part of its
    source's target over its size for certain, and once more with the rest as
    probability, drawn from a hash of doc_id and ``seed``, so reruns agree and
    repeated rows fare alike. A null text has no words; a source without words
    gives nothing. Columns with the names of the new ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    docs = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    plan = cut_lineage(source_targets(docs.select("source", "size"), weights, share, most)
                       .withColumnRenamed("source", "_source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (docs.join(narrow(plan), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")))


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows of the mix itself: each document as often as ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop(
        "_copy", "size", "source_size", "target", "copies")
