"""Connected components of a large graph, contracted round by round in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlake.sources.storage import cut_lineage


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` by their labels where they have one."""
    named = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    return df.join(named, column, "left").withColumn(column, F.coalesce("_label", column)).drop("_label")


def to_roots(labels: DataFrame) -> DataFrame:
    """Follow labels that are nodes themselves to the end, doubling the distance with each step."""
    while True:
        labels = cut_lineage(labels)
        steps = labels.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        moved = labels.join(steps, "label", "left")
        if moved.filter(F.col("_next").isNotNull()).isEmpty():
            return labels
        labels = moved.select("node", F.coalesce("_next", "label").alias("label"))


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b) but the smallest of each component, which is the label.

    In each round every node hooks onto its smallest neighbour if that is
    smaller, chains of hooks are followed to their roots, and the links are
    redrawn between roots, until none is left. Rows with a null or with equal
    ends link nothing; an empty table gives an empty result.
    """
    found: DataFrame | None = None
    while True:
        links = cut_lineage(links.filter("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        if found is not None and links.isEmpty():
            return found
        hooks = to_roots(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")))
        found = hooks if found is None else cut_lineage(_relabel(found, "label", hooks).unionByName(hooks))
        links = _relabel(_relabel(links, "a", hooks), "b", hooks)
