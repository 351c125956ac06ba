"""Small helpers that the operators of this package share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlake.sources.storage import shared_dir

#: A table of at most so many narrow rows (some 50 MB) is sent whole to every executor; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000


def narrow(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if a count shows it to be small. For stored tables of a few short columns."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def new_folder(spark, label: str) -> str:
    """A fresh folder for this run's files, below the folder that all executors share."""
    return f"{shared_dir(spark)}/lessonlake/{label}-{uuid.uuid4().hex}"


def open_file(path: str, write: bool = False):
    """A binary stream on any store that pyarrow knows (local, HDFS, S3, GCS), for use inside tasks."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    store, inner = fs.FileSystem.from_uri(path)
    if not write:
        return store.open_input_stream(inner)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column``; a longer value stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
        del batch
        pa.default_memory_pool().release_unused()
