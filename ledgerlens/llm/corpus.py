"""Reading the corpus tables, and the batch helper that the operators share."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path

SLICE_BYTES = 4 << 20


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``, one file or a folder of them, with the schema that its files carry."""
    return spark.read.parquet(table_path(data_dir, name))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until it differs from all columns of ``docs``, for a column that comes and goes."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def share[Value](value: Value) -> Callable[[], Value]:
    """Broadcast an object together with its class, so executors need no copy of this package. The returned function
    gives it to a task, which calls it once."""
    sent = SparkSession.active().sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def cuts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Offset and length of row ranges that hold about ``size`` bytes of text, and one row at least.

    Python objects made from a range take many times its size, so this bounds a worker's memory whatever the length of
    the rows.
    """
    start = held = 0
    for i, n in enumerate(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_pylist()):
        if held and held + n > size:
            yield start, i - start
            start, held = i, 0
        held += n + 64
    if start < len(texts):
        yield start, len(texts) - start


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    for start, n in cuts(texts, size):
        yield texts.slice(start, n)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, n in cuts(batch[text], size):
            yield batch.slice(start, n)
