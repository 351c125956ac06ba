"""Near-duplicate texts by the Jaccard similarity of their word n-gram sets, without comparing all pairs.

The documents and their n-grams form a sparse incidence matrix, and the
overlaps of all pairs are its product with its own transpose. Two bounds keep
the product small. Columns are ordered from rare to frequent n-grams, and a
document enters the first block of the product only with its leading columns:
any pair that is similar enough must meet there. A pair that meets is dropped
where the sizes and the columns still to come can no longer give the overlap
that it needs, or where too few of the leading columns are common. For the
pairs that are left the exact overlap is accumulated over all columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.llm.components import components
from lessonlake.llm.shingles import shingle_sets
from lessonlake.llm.tables import narrow, slices
from lessonlake.sources.storage import cut_lineage

#: N-grams are counted by the leading bits of their hashes, in a table of fixed size. It only orders the columns.
COUNT_BITS = 20
SLICE_BYTES = 1_000_000


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the n-grams of each hash range, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            hashes = np.concatenate(shingle_sets(batch.column("text"), width))
            total += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=1 << COUNT_BITS)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    parts = docs.select("text").mapInArrow(count, "counts binary").rdd.map(lambda r: np.frombuffer(r[0], np.float32))
    return parts.treeReduce(np.add) if parts.getNumPartitions() else np.zeros(1 << COUNT_BITS, np.float32)


def _incidence(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set size, a digest of the set, and its leading columns in the order from rare to frequent."""
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(_frequencies(docs, width))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            sizes, digests, heads = [], [], []
            for own in shingle_sets(batch.column("text"), width):
                n = len(own)
                sizes.append(n)
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                lead = n - -(-percent * n // 100) + 1 if n else 0
                often = counts.value[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                heads.append(own[np.lexsort((own, often))[:lead]].view(np.int64))
            ends = np.cumsum([0, *map(len, heads)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(heads)))],
                ["doc_id", "n_shingles", "digest", "head"])

    return docs.mapInArrow(rows, "doc_id long, n_shingles long, digest binary, head array<long>")


def _side_by_side(pairs: DataFrame, docs: DataFrame, value: Column) -> DataFrame:
    """The pairs (a, b) with the value of document a as ``one`` and that of document b as ``other``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    values = docs.join(narrow(ids), "doc_id", "left_semi").select("doc_id", value.alias("value"))
    return (pairs.join(values.select(F.col("doc_id").alias("a"), F.col("value").alias("one")), "a")
            .join(values.select(F.col("doc_id").alias("b"), F.col("value").alias("other")), "b"))


def _promising(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose leading columns have enough in common for the overlap that they need.

    Up to the end of the leading columns that end first, common columns are
    among the leading ones of both documents. The others can only lie behind.
    """
    heads = _side_by_side(pairs, rows, F.struct(F.col("n_shingles").alias("n"), "head"))
    most = ("size(array_intersect(one.head, other.head))"
            " + greatest(one.n - size(one.head), other.n - size(other.head))")
    enough = heads.filter(f"(100 + {percent}) * ({most}) >= {percent} * (one.n + other.n)").select("a", "b")
    # Pairs of repeated rows are dropped from the stored ones: within the join, that would keep a skewed key in one task.
    return cut_lineage(enough).distinct()


def _overlaps(pairs: DataFrame, rows: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose exact similarity over all columns reaches the threshold."""
    both = _side_by_side(_promising(pairs, rows, percent), docs, F.col("text"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "one", SLICE_BYTES), "other", SLICE_BYTES):
            keep = []
            for one, two in zip(*(shingle_sets(batch.column(c), width) for c in ("one", "other")), strict=True):
                common = len(one) + len(two) - len(np.union1d(one, two))
                keep.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "one", "other").mapInArrow(similar, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by n-gram sets with a Jaccard similarity of at least ``percent`` / 100.

    Takes doc_id (an integer without repeats) and text; other columns are
    ignored. Returns one row per document: doc_id, n_shingles (the size of its
    set) and component_id, the smallest doc_id reachable by links, itself
    included. Null and empty texts and texts without words have no n-grams and
    link with nothing. Rows that repeat exactly under one doc_id fare alike. An
    empty table gives an empty result.

    Documents with equal sets are one class, so copies never form pairs. Every
    class is first compared with the most central class that it meets (a star,
    not all pairs); then only pairs between groups that are still apart.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = cut_lineage(_incidence(docs, width, percent))
    classes = cut_lineage(rows.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id")))
    member = cut_lineage(rows.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
                         .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")))
    leads = (rows.join(narrow(classes.select(F.col("class_id").alias("doc_id"))), "doc_id", "left_semi")
             .select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("head").alias("at", "gram")))
    shared = leads.groupBy("gram").agg(F.count(F.lit(1)).alias("_docs")).filter("_docs > 1").select("gram")
    leads = cut_lineage(leads.join(shared, "gram"))

    def fits(a: str, b: str) -> str:
        """Sizes and remaining columns of a pair that meets in a column still allow the overlap that it needs."""
        return (f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) and "
                f"(100 + {percent}) * least({a}.n - {a}.at, {b}.n - {b}.at) >= {percent} * ({a}.n + {b}.n)")

    centres = leads.groupBy("gram").agg(F.min(F.struct("at", "doc_id", "n")).alias("c")).select("gram", "c.*")
    stars = (leads.alias("x").join(centres.alias("y"), "gram").filter("x.doc_id <> y.doc_id and " + fits("x", "y"))
             .groupBy(F.col("x.doc_id").alias("a")).agg(F.min(F.struct("y.at", "y.doc_id")).alias("c"))
             .select("a", F.col("c.doc_id").alias("b")))
    links = cut_lineage(_overlaps(cut_lineage(stars), rows, docs, width, percent))

    groups = components(links)
    placed = (leads.join(groups.select(F.col("node").alias("doc_id"), "label"), "doc_id", "left")
              .withColumn("label", F.coalesce("label", "doc_id")))
    apart = placed.groupBy("gram").agg(F.min("label").alias("_l"), F.max("label").alias("_h")).filter("_l < _h")
    placed = cut_lineage(placed.join(apart.select("gram"), "gram"))
    pairs = (placed.alias("x").join(placed.alias("y"), F.expr("x.gram = y.gram and x.label < y.label and "
                                                              + fits("x", "y")))
             .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    more = _overlaps(cut_lineage(pairs), rows, docs, width, percent)
    groups = components(links.unionByName(more)).select(F.col("node").alias("class_id"), "label")
    return (member.join(groups, "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "class_id").alias("component_id")))
