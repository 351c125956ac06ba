"""Token ids in compact binary files: canonical Huffman codes in blocks that can be read on their own.

A file holds the code length of every id, then blocks of documents. A block
begins with the document ids, their numbers of ids, and the bit offset of
every ``STRIDE``-th id; the bits follow. A reader starts at all of these
offsets at once and decodes one id from each with a single table look-up.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlake.llm.tables import new_folder, open_file, slices
from lessonlake.llm.tokens import SLICE_BYTES, SharedEncoder, tokenizer_spec
from lessonlake.sources.storage import cut_lineage

MAGIC = b"TOKHUF01"
STRIDE = 128
BLOCK_IDS = 150_000
LONGEST_CODE = 20


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol's code in the best prefix code without a code over ``longest`` bits; 0 for unused symbols.

    Package-merge: in every level the cheapest symbols and pairs of the level
    below are merged by weight, and how often a symbol is among the cheapest
    2n - 2 items is its code length.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    n = len(used)
    if n <= 1:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(n - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    weights, level, levels = counts[order].astype(np.float64), np.zeros(0), []
    for _ in range(longest):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        level = both[place]
        levels.append(place < n)
    take, total = 2 * n - 2, np.zeros(n, np.int64)
    for symbols in reversed(levels):
        own = int(symbols[:take].sum())
        total[:own] += 1
        take = 2 * (take - own)
    lengths[order] = total
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each symbol, and the symbols in the order of their codes."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    own = lengths[order].astype(np.int64)
    widest = int(own.max(initial=1))
    spans = np.int64(1) << (widest - own)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = ((np.cumsum(spans) - spans) >> (widest - own)).astype(np.uint64)
    return codes, order


def encode_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids as one string of bits, and the bit offset of every ``STRIDE``-th."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    word = starts >> 5
    value = codes[ids] << (64 - size - (starts & 31)).astype(np.uint64)
    words = int(ends[-1] >> 5) + 2 if len(ids) else 0
    bits = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), words)
    bits += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
    return bits.astype(">u4").tobytes(), starts[::STRIDE]


class Decoder:
    """Decodes by a table that holds, for all next bits of the longest code's size, the id and its code length."""

    def __init__(self, lengths: np.ndarray):
        self.width = int(lengths.max(initial=1))
        _, order = canonical_codes(lengths)
        spans = np.int64(1) << (self.width - lengths[order].astype(np.int64))
        self.ids = np.zeros(1 << self.width, np.int32)
        self.sizes = np.zeros(1 << self.width, np.uint8)
        self.ids[:spans.sum()] = np.repeat(order, spans)
        self.sizes[:spans.sum()] = np.repeat(lengths[order], spans)

    def decode(self, bits: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """All ids of a block, one step of every stretch between offsets at a time."""
        words = np.concatenate([np.frombuffer(bits, ">u4").astype(np.uint64), np.zeros(2, np.uint64)])
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        ids, at = np.zeros((STRIDE, len(offsets)), np.int32), offsets.astype(np.int64)
        last, shift = len(pairs) - 1, 64 - self.width
        for k in range(min(STRIDE, count)):
            window = pairs[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)
            entry = (window >> np.uint64(shift)).astype(np.int64)
            ids[k] = self.ids[entry]
            at += self.sizes[entry]
        return ids.T.reshape(-1)[:count]


def _pack(ids: np.ndarray) -> bytes:
    """Ids on their way through Spark: their bytes by rank, compressed."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, codec="zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<u4").astype(np.int32)


def encode_documents(docs: DataFrame, end_id: int = 2, tokenizer: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The compressed ids of each whole text with ``end_id`` after them (doc_id, n, ids), and the counts (id, n) of all ids."""
    shared = docs.sparkSession.sparkContext.broadcast(SharedEncoder(tokenizer_spec(tokenizer)))
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("ids", pa.binary()), ("id", pa.int64())])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, counts = shared.value.encoder.encode_all, np.array([end_id], np.int32), np.zeros(0, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            found = [np.concatenate([ids, end]) for ids in encode(batch.column("text"))]
            more = np.bincount(np.concatenate(found), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, found), pa.int64()), pa.array(map(_pack, found), pa.binary()),
                pa.nulls(len(found), pa.int64())], schema=schema)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(used), pa.int64()), pa.array(counts[used]),
                                          pa.nulls(len(used), pa.binary()), pa.array(used)], schema=schema)

    stored = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInArrow(tokens, "doc_id long, n long, ids binary, id long"))
    return (stored.filter("id is null").select("doc_id", "n", "ids"),
            stored.filter("id is not null").groupBy("id").agg(F.sum("n").alias("n")))


def _code_table(counts: DataFrame) -> np.ndarray:
    """Code lengths from the counts of all ids; there are as many counts as the vocabulary has ids."""
    found = counts.toPandas()
    table = np.zeros(int(found["id"].max()) + 1 if len(found) else 0, np.int64)
    table[found["id"]] = found["n"]
    return code_lengths(table)


def write_token_files(docs: DataFrame, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents in ascending doc_id order; returns the files as (path, docs, before).

    ``before`` counts the ids in all files before this one. Takes doc_id and
    text; other columns are ignored. A null or empty text has only the end id;
    rows that share a doc_id follow each other. Each attempt of a task writes
    files of its own, and only those of the finished one are listed.
    """
    folder = new_folder(docs.sparkSession, "tokens")
    tokens, counts = encode_documents(docs, end_id, tokenizer)
    table = docs.sparkSession.sparkContext.broadcast(_code_table(counts))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, path, first = table.value, f"{folder}/{uuid.uuid4().hex}.tok", None
        codes, _ = canonical_codes(lengths)
        out, docs, total = None, 0, 0

        def block(held: list[tuple[int, np.ndarray]]) -> None:
            ids = np.concatenate([x for _, x in held])
            bits, offsets = encode_bits(ids, codes, lengths)
            out.write(struct.pack("<4q", len(held), len(ids), len(offsets), len(bits)))
            for part in ([d for d, _ in held], [len(x) for _, x in held], offsets):
                out.write(np.asarray(part, "<i8").tobytes())
            out.write(bits)

        held, size = [], 0
        for batch in slices(batches, "ids", 4_000_000):
            for doc, n, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "ids")), strict=True):
                if out is None:
                    first, out = doc, open_file(path, write=True)
                    out.write(MAGIC + struct.pack("<q", len(lengths)) + lengths.tobytes())
                held.append((doc, _unpack(data, n)))
                docs, total, size = docs + 1, total + n, size + n
                if size >= BLOCK_IDS:
                    block(held)
                    held, size = [], 0
        if out is not None:
            if held:
                block(held)
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first": [first], "docs": [docs], "ids": [total]})

    files = cut_lineage(tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                        .mapInArrow(write, "path string, first long, docs long, ids long"))
    before = F.sum("ids").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("path", "docs", F.coalesce(before, F.lit(0)).alias("before"))


def read_blocks(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block: the documents, how many ids each has, and all their ids."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("this is no token file")
    decoder = Decoder(np.frombuffer(stream.read(struct.unpack("<q", stream.read(8))[0]), np.uint8))
    while head := stream.read(32):
        docs, count, marks, size = struct.unpack("<4q", head)
        doc_ids, lengths, offsets = (np.frombuffer(stream.read(8 * n), "<i8") for n in (docs, docs, marks))
        yield doc_ids, lengths, decoder.decode(stream.read(size), offsets, count)


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids (32-bit binary)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                with open_file(path) as stream:
                    for docs, lengths, ids in read_blocks(stream):
                        ends = np.cumsum(lengths)
                        parts = [ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, lengths, strict=True)]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": docs, "start": before + ends - lengths, "n_tokens": lengths,
                            "ids": pa.array(parts, pa.binary())})
                        before += int(ends[-1])

    spread = files.select("path", "before").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
