"""Web archives: one gzip member per WARC record, written by tasks and read back one record at a time."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlake.llm.tables import new_folder, open_file, slices
from lessonlake.sources.storage import cut_lineage

ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 18
NAME = "urn:page:"


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One compressed record. With ``original``, it only refers to that page's record, which has the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<{NAME}{page_id}>",
              "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~-._"),
              "WARC-Payload-Digest": _digest(payload), "Content-Type": "application/http; msgtype=response"}
    if original is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<{NAME}{original}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a stream, which is read and decompressed piece by piece."""
    unpacker, parts, data = zlib.decompressobj(31), [], stream.read(CHUNK)
    started = False
    while data:
        started = True
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts, started = zlib.decompressobj(31), [], False
        data = data or stream.read(CHUNK)
    if started:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def parse(content: bytes) -> dict:
    """A record's page, payload and type. The block is framed by its declared length, the payload held to its digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    if not head.startswith(b"WARC/") or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its content-length")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    response = fields["warc-type"] == "response"
    if response and _digest(payload) != fields["warc-payload-digest"]:
        raise ValueError(f"the payload of {fields['warc-record-id']} differs from its digest")

    def page(name: str) -> int | None:
        return int(fields[name].strip("<>").removeprefix(NAME)) if name in fields else None

    return {"page_id": page("warc-record-id"), "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
            "refers_to": page("warc-refers-to"), "payload": payload if response else None,
            "payload_bytes": int(_fields(http)["content-length"]),
            "payload_digest": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()}


def write_archives(pages: DataFrame, least_bytes: int = 1000, date: str = "2025-06-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns the archives as (path, records).

    Of pages with the same payload of at least ``least_bytes`` the one with
    the largest page_id is stored, the others revisit it. A null html is an
    empty payload, a null url an empty address; other columns are ignored.
    page_id must not be null; rows that repeat get a record each. Each attempt
    of a task writes files of its own and only those of the finished one are
    listed, so a lost executor leaves no gap and no double.
    """
    folder = new_folder(pages.sparkSession, "archives")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    size, digest = F.octet_length("html"), F.sha1(F.col("html").cast("binary"))
    copies = (pages.filter(size >= least_bytes).groupBy(digest.alias("_digest"))
              .agg(F.max("page_id").alias("_largest"), F.min("page_id").alias("_least"))
              .filter("_largest > _least").select("_digest", "_largest"))
    marked = (pages.join(copies, (digest == F.col("_digest")) & (size >= least_bytes), "left")
              .select("page_id", "url", "html", F.expr("nullif(_largest, page_id)").alias("original")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, written, records = None, "", 0, 0
        for batch in slices(batches, "html", CHUNK * 16):
            for row in batch.to_pylist():
                if out is None:
                    path, written, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = open_file(path, write=True)
                data = record(row["page_id"], row["url"], row["html"].encode(), row["original"], date)
                out.write(data)
                written, records = written + len(data), records + 1
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return cut_lineage(marked.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives in ``path``: page_id, url, record_type, refers_to, payload and its size and digest.

    A revisit has no payload of its own. Fails on a truncated archive, a wrong
    length or a payload that differs from its digest.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with open_file(path) as stream:
                    for content in members(stream):
                        rows.append(parse(content))
                        size += len(content)
                        if size >= 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload binary, "
                                   "payload_bytes long, payload_digest string")
