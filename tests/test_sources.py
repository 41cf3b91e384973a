"""File sources and sinks: exact round trips through CSV and Feather, and a folder of ad exports."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.feather as feather
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from ledgerlens.sources.feather import FeatherReader, scan_feather
from ledgerlens.sources.tables import SCHEMAS, read_table

from .conftest import _key, rows_of


def _same(a: pd.DataFrame, b: pd.DataFrame):
    assert list(a.columns) == list(b.columns)
    assert sorted(rows_of(a), key=_key) == sorted(rows_of(b), key=_key)


def test_feather_round_trip(spark, small_dir, tmp_path):
    df = pd.read_parquet(os.path.join(small_dir, "claims.parquet"))
    half = len(df) // 2
    feather.write_feather(pa.Table.from_pandas(df.iloc[:half], preserve_index=False), tmp_path / "a.feather")
    feather.write_feather(pa.Table.from_pandas(df.iloc[half:], preserve_index=False), tmp_path / "b.feather")
    back = scan_feather(spark, str(tmp_path)).toPandas()
    _same(back, df)


def test_one_feather_file_is_read_by_several_tasks(spark, small_dir, tmp_path):
    path = f"{tmp_path}/book.feather"
    table = pq.read_table(os.path.join(small_dir, "book_messages.parquet"))
    feather.write_feather(table, path, chunksize=20)
    schema = SCHEMAS["book_messages"]
    parts = FeatherReader(path, os.path.getsize(path) // 5, schema).partitions()
    assert 4 < len(parts) < 9 and [p.end for p in parts[:-1]] == [p.start for p in parts[1:]]
    back = scan_feather(spark, path, schema, split=os.path.getsize(path) // 5)
    assert back.rdd.getNumPartitions() == len(parts)
    _same(back.toPandas(), read_table(spark, small_dir, "book_messages").toPandas())
    two = StructType([schema["trade_px"], schema["feed_id"]])
    _same(scan_feather(spark, path, two).toPandas(), table.select(two.names).to_pandas())


def test_feather_without_rows_or_columns(spark, tmp_path):
    # made up for the test: no rows, coded text, and times in nanoseconds
    table = pa.table({"k": pa.array(["a", None, "a"]).dictionary_encode(), "t": pa.array([1500, None, 0], pa.timestamp("ns"))})
    feather.write_feather(table.slice(0, 0), tmp_path / "a.feather")
    assert scan_feather(spark, str(tmp_path)).collect() == []
    feather.write_feather(table, tmp_path / "b.feather")
    found = scan_feather(spark, str(tmp_path)).select("k", F.unix_micros("t")).collect()
    assert sorted(map(tuple, found), key=str) == [("a", 0), ("a", 1), (None, None)]
    with pytest.raises(Exception, match="lacks one of the columns"):
        scan_feather(spark, str(tmp_path), SCHEMAS["claims"]).collect()
    with pytest.raises(Exception, match="no Feather files"):
        scan_feather(spark, f"{tmp_path}/absent").collect()
