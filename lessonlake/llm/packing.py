"""Packing token sequences of fixed length by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lessonlake.llm.tables import slices
from lessonlake.llm.tokens import SLICE_BYTES, SharedEncoder, tokenizer_spec

#: Ids that a task holds while it packs them together (4 bytes each). More text only makes another round.
HELD_IDS = 5_000_000


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._change(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least room that holds ``length``: its number and room, or None."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, longest pieces first, and the number of windows."""
    window, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    tree = OpenWindows(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.tightest(length) if length < capacity else None
        if found is None:
            found, used = (used, capacity), used + 1
        window[i], offset[i] = found[0], capacity - found[1]
        tree.add(found[0], found[1] - length)
    return window, offset, used


def pack(docs: DataFrame, length: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Cut the token ids of whole texts into pieces and lay them into sequences of at most ``length`` ids.

    Takes doc_id and text; other columns are ignored. A document's ids end
    with ``end_id``, so a null or empty text has that one. A document longer
    than a sequence is first cut into full ones; the rest goes to the open
    sequence with the least room that holds it. Returns per piece: doc_id,
    start (ids of the document before it), length, doc_tokens, sequence_id,
    offset in the sequence, and ids (32-bit little-endian). Rows that repeat
    are packed as often as they come. Each task packs its own rows, so nothing
    is shuffled; sequence ids are unique across tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedEncoder(tokenizer_spec(tokenizer)))

    def lay(held: list[tuple], base: int) -> Iterator[pa.RecordBatch]:
        pieces = [(doc, at, ids[at:at + length], len(ids)) for doc, ids in held for at in range(0, len(ids), length)]
        window, offset, _ = best_fit(np.array([len(p[2]) for p in pieces]), length)
        for k in range(0, len(pieces), 1000):
            doc, start, ids, total = zip(*pieces[k:k + 1000], strict=True)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()),
                "length": pa.array(map(len, ids), pa.int64()), "doc_tokens": pa.array(total, pa.int64()),
                "sequence_id": base + window[k:k + 1000], "offset": offset[k:k + 1000],
                "ids": pa.array([i.tobytes() for i in ids], pa.binary())})

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = shared.value.encoder.encode_all, np.array([end_id], np.int32)
        base, held, size = TaskContext.get().partitionId() << 36, [], 0
        for batch in slices(batches, "text", SLICE_BYTES):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text")), strict=True):
                held.append((doc, np.concatenate([ids, end])))
                size += len(held[-1][1])
            if size >= HELD_IDS:
                yield from lay(held, base)
                base, held, size = base + size, [], 0
        if held:
            yield from lay(held, base)

    return docs.select("doc_id", "text").mapInArrow(
        sequences, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
