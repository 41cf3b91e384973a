"""Feather (Arrow IPC) files as a Spark data source.

A Feather file is a row of record batches with an index at its end. The index tells how the file can be split, so that
several tasks read one file, each only its own batches, one at a time. No task holds a whole file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

ENDINGS = (".feather", ".arrow")
#: Bytes of a file that one task reads, and rows that it hands to Spark at once.
SPLIT_BYTES, ROWS = 64 << 20, 10_000


def located(path: str) -> tuple[pafs.FileSystem, str]:
    """File system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), os.path.abspath(path))


def feather_files(path: str) -> list[tuple[str, int]]:
    """Paths and sizes of the Feather files in a folder, or of the file itself."""
    fs, root = located(path)
    found = fs.get_file_info(root)
    if found.type == pafs.FileType.Directory:
        files = [i for i in fs.get_file_info(pafs.FileSelector(root)) if i.path.endswith(ENDINGS)]
    else:
        files = [found] if found.type == pafs.FileType.File else []
    if not files:
        raise FileNotFoundError(f"no Feather files in {path}")
    return sorted((i.path, i.size) for i in files)


@dataclass
class Batches(InputPartition):
    """Record batches ``start`` to ``end`` of one file."""

    file: str
    start: int
    end: int


class FeatherReader(DataSourceReader):
    def __init__(self, path: str, split: int, schema: StructType) -> None:
        self.path, self.split, self.schema = path, split, schema

    def partitions(self) -> list[Batches]:
        fs, _ = located(self.path)

        def pieces(file: tuple[str, int]) -> list[Batches]:
            name, size = file
            with fs.open_input_file(name) as f:
                n = pa.ipc.open_file(f).num_record_batches
            each = max(1, n * self.split // max(size, 1))
            return [Batches(name, i, min(i + each, n)) for i in range(0, n, each)]

        with ThreadPoolExecutor(16) as pool:
            found = [p for own in pool.map(pieces, feather_files(self.path)) for p in own]
        return found or [Batches("", 0, 0)]

    def read(self, partition: Batches) -> Iterator[pa.RecordBatch]:
        if partition.start == partition.end:
            return
        kind = to_arrow_schema(self.schema)
        fs, _ = located(self.path)
        with fs.open_input_file(partition.file) as f:
            stored = pa.ipc.open_file(f).schema
            wanted = sorted(stored.get_field_index(c) for c in kind.names)
            if wanted and wanted[0] < 0:
                raise ValueError(f"{partition.file} lacks one of the columns {', '.join(kind.names)}, or has it twice")
            reader = pa.ipc.open_file(f, options=pa.ipc.IpcReadOptions(included_fields=wanted))
            for i in range(partition.start, partition.end):
                batch = reader.get_batch(i)
                for row in range(0, batch.num_rows, ROWS):
                    part = batch.slice(row, ROWS)
                    columns = [plain(part.column(c.name)).cast(c.type, safe=False) for c in kind]
                    yield pa.RecordBatch.from_arrays(columns, schema=kind)


def plain(column: pa.Array) -> pa.Array:
    return column.dictionary_decode() if pa.types.is_dictionary(column.type) else column


class FeatherSource(DataSource):
    """``spark.read.format("feather_batches")`` with the options ``path`` and ``split`` (bytes for each task)."""

    @classmethod
    def name(cls) -> str:
        return "feather_batches"

    def schema(self) -> StructType:
        fs, _ = located(self.options["path"])
        with fs.open_input_file(feather_files(self.options["path"])[0][0]) as f:
            fields = [pa.field(c.name, c.type.value_type if pa.types.is_dictionary(c.type) else c.type) for c in pa.ipc.open_file(f).schema]
        return from_arrow_schema(pa.schema(fields))

    def reader(self, schema: StructType) -> FeatherReader:
        return FeatherReader(self.options["path"], int(self.options.get("split", SPLIT_BYTES)), schema)


def scan_feather(spark: SparkSession, path: str, schema: StructType | None = None, split: int = SPLIT_BYTES) -> DataFrame:
    """A Feather file, or all of a folder, read by one task for each ``split`` bytes.

    Only the columns of ``schema`` are read, by name; without it, all that the first file has. A record batch is the
    smallest piece that can be read: common writers put 65,536 rows in one.
    """
    spark.dataSource.register(FeatherSource)
    reader = spark.read.format(FeatherSource.name()).option("path", path).option("split", split)
    return (reader.schema(schema) if schema is not None else reader).load()
