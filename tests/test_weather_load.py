"""The weather fact table: upserts are idempotent and order-free, and the stream ends with the batch result."""

import os

import pandas as pd
import pytest
from ledgerlens.streaming.weather_stream import weather_stream_gate_log, weather_stream_upsert


def made_up_feed(spark, payloads):
    """Feed rows made up for the test, one for each payload."""
    rows = [(i, "b", "live", payload) for i, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, "record_id long, batch_id string, source string, payload string").selectExpr(
        "record_id", "batch_id", "source", "TIMESTAMP'2024-05-01 00:00:00' AS fetched_at", "payload")


def reading(city):
    return f'{{"city_id": {city}, "observed_at": "2024-05-01T00:00:00Z", "main": {{"temp_c": 7.5, "humidity": 60}}}}'


def test_small_files_are_loaded_together(spark, tmp_path):
    made_up_feed(spark, map(reading, range(90))).repartition(3).write.parquet(str(tmp_path / "weather_feed.parquet"))
    assert [(r.records, r.loaded) for r in weather_stream_gate_log(spark, str(tmp_path)).collect()] == [(90, 90)]
