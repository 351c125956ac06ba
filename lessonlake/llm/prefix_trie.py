"""The trie of conversation prefixes, built from its leaves by truncation.

Conversations are dealt in the order of their turns. Where the next one leaves
the branch of those before it, the branch is taken down from its deepest turn:
each step strips one turn and merges what is left with the surviving prefix, so
every node is found and summed up in the same pass. Branches that reach over
the border of a task are finished in a second pass over those few nodes alone.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlake.sources.storage import cut_lineage

KEY_BYTES = 16
#: Ids of equal conversations are joined to one text per range of 2^13 ids, so no task gathers all copies.
RANGE_BITS = 13
NODE = ("key binary, parent binary, depth long, size long, conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, open boolean")
SCHEMA = pa.schema([("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()),
                    ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
                    ("open", pa.bool_())])
BATCH_ROWS = 10_000


class _Prefix:
    """One node while conversations below it still come in."""

    __slots__ = ("key", "size", "first", "n", "children", "leaves", "saved", "ends")

    def __init__(self, key: bytes, size: int):
        self.key, self.size, self.first = key, size, None
        self.n = self.children = self.leaves = self.saved = 0
        self.ends = None

    def add(self, first: int, n: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n += n

    def close(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.size


def _batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), SCHEMA.types)], schema=SCHEMA)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), SCHEMA.types)], schema=SCHEMA)


def _truncate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of conversations that come sorted by path; open ones may also have conversations in other tasks."""

    def rows() -> Iterator[tuple]:
        stack, path, shared = [_Prefix(b"", 0)], b"", None

        def strip() -> tuple:
            """Take the deepest node off the branch and merge it with the one above, unless its rest lies elsewhere."""
            nonlocal shared
            node, depth = stack.pop(), len(stack)
            if depth <= shared:
                shared = depth - 1
                return row(node, depth, True)
            node.close()
            above = stack[-1]
            above.add(node.first, node.n)
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
            return row(node, depth, False)

        def row(node: _Prefix, depth: int, is_open: bool) -> tuple:
            return (node.key, stack[-1].key if stack else None, depth, node.size, node.first, node.n, node.children,
                    node.leaves, node.saved, node.ends and node.ends.hexdigest(), is_open)

        for batch in batches:
            for new, sizes, first, n, ids in zip(*(batch.column(c) for c in ("path", "sizes", "first", "n", "ids"))):
                new, same = new.as_py(), 0
                while same < len(path) and path[same:same + KEY_BYTES] == new[same:same + KEY_BYTES]:
                    same += KEY_BYTES
                if shared is None:
                    shared = len(new) // KEY_BYTES
                while len(stack) - 1 > same // KEY_BYTES:
                    yield strip()
                for at, size in zip(range(same, len(new), KEY_BYTES), sizes.as_py()[same // KEY_BYTES:]):
                    key = hashlib.blake2b(stack[-1].key + new[at:at + KEY_BYTES], digest_size=KEY_BYTES).digest()
                    stack.append(_Prefix(key, size))
                path, node = new, stack[-1]
                node.add(first.as_py(), n.as_py())
                if node.ends:
                    node.ends.update(b",")
                node.ends = node.ends or hashlib.sha256()
                node.ends.update(ids.as_py().encode())
        if shared is not None:
            shared = len(stack)
            while stack:
                yield strip()

    return _batches(rows())


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Close the open nodes, which come deepest first, and merge each with the node above it."""
    below = defaultdict(lambda: _Prefix(b"", 0))

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for r in batch.to_pylist():
                node = below.pop(r["key"], None) or _Prefix(b"", 0)
                node.size = r["size"]
                if r["n_convs"]:
                    node.add(r["conv_id"], r["n_convs"])
                node.children += r["n_children"]
                node.leaves += r["n_leaves"]
                node.saved += r["saved_tokens"]
                node.close()
                if r["depth"]:
                    above = below[r["parent"]]
                    above.add(node.first, node.n)
                    above.children += 1
                    above.leaves += node.leaves
                    above.saved += node.saved
                yield (r["key"], r["parent"], r["depth"], node.size, node.first, node.n, node.children, node.leaves,
                       node.saved, r["ends_sha256"], False)

    return _batches(rows())


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns count by turn, null first; those that share a turn
    by a hash of their content. A null role or text is empty. ``members``
    (conv_id) names further conversations, which may have no turns; repeated
    ids count once, and rows with a null conv_id take no part. Other columns
    are ignored. Without any conversation there is no node.

    Returns conv_id (the smallest member), depth (0 for the root, which has no
    text), parent_conv_id, n_convs, n_children, n_leaves (childless nodes in
    the subtree, the node included), saved_tokens (over the subtree, the UTF-8
    bytes of each node's last text for every member but one) and ends_sha256
    (over the ids of the conversations that end there, ascending, with commas).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("hash"),
                    F.octet_length(text).cast("long").alias("size"))
    found = turns.select("conv_id", turn.alias("turn"))
    if members is not None:
        found = found.unionByName(members.select("conv_id", F.lit(None).cast(found.schema["turn"].dataType).alias("turn")))
    whole = found.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    alike = whole.select("conv_id", F.unhex(F.array_join(F.col("turns.hash"), "")).alias("path"),
                         F.col("turns.size").alias("sizes")).groupBy(
        "path", F.shiftright("conv_id", RANGE_BITS).alias("range")).agg(
        F.first("sizes").alias("sizes"), F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    nodes = cut_lineage(cut_lineage(alike).repartitionByRange("path").sortWithinPartitions("path", "range")
                        .mapInArrow(_truncate, NODE))
    seams = nodes.filter("open").groupBy("key", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"))
    nodes = cut_lineage(nodes.filter("not open").unionByName(
        seams.withColumn("open", F.lit(True)).select(nodes.columns).coalesce(1).sortWithinPartitions(F.desc("depth"))
        .mapInArrow(_finish, NODE)))
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
