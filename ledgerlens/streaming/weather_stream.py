"""Continuous weather ingest: the feed as a file stream, each micro-batch validated, gated and upserted.

Progress lives in the stream checkpoint, so a stopped job resumes where it
left off. A micro-batch replayed after a failure is harmless: the quarantine
and gate outputs of a batch are overwritten by batch id, and the upsert keeps
the latest version per key whatever order or how often records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.weather import fact_table, load_batch
from ..session import fresh_subdir
from ..sources.tables import SCHEMAS, table_path

# Every micro-batch rewrites the days it touches, so many small ones would write a large table again and again.
BATCH_BYTES = 256 * 1024 ** 2
GATE_LOG = ("records long, quarantined long, loaded long, null_required long, out_of_range long, passed boolean, "
            "batch long")


def start_weather_stream(spark: SparkSession, source: str, target: str, state_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ingesting the parquet feed files in ``source``, a folder or a pattern, into the fact table at ``target``.

    ``state_dir`` holds the stream checkpoint plus per-batch quarantine and gate
    outputs. With ``available_now`` the query processes what is there and stops.
    A micro-batch takes ``files_per_batch`` files, or without it as many as fit into ``BATCH_BYTES``.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(SCHEMAS["weather_feed"]).option(*limit).parquet(source)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        gate = load_batch(batch.sparkSession, batch, target, f"{state_dir}/quarantine/batch={batch_id}", as_one=True)
        gate.drop("batch_id").write.mode("overwrite").parquet(f"{state_dir}/gate/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_whole_feed(spark: SparkSession, data_dir: str, target: str, state_dir: str) -> None:
    """Ingest the landed feed, one file or a folder of them, and stop when every record is processed."""
    path = table_path(data_dir, "weather_feed")
    source = f"{path[:-1]}[{path[-1]}]"  # as a pattern, a stream takes a file as well as a folder
    start_weather_stream(spark, source, target, state_dir).awaitTermination()


def weather_stream_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                          state_dir: str | None = None) -> DataFrame:
    """Stream the whole landed feed into a fact table and return it. Folders default to new ones under the session's
    shared checkpoint folder."""
    target = target or fresh_subdir(spark, "weather_stream_fact")
    stream_whole_feed(spark, data_dir, target, state_dir or fresh_subdir(spark, "weather_stream_state"))
    return fact_table(spark, target)


def weather_stream_gate_log(spark: SparkSession, data_dir: str, target: str | None = None,
                            state_dir: str | None = None) -> DataFrame:
    """The load gate's verdict on every micro-batch of the stream. The log lies in the stream's state folder under the
    number of the micro-batch, so one that runs again replaces its own row."""
    state_dir = state_dir or fresh_subdir(spark, "weather_stream_state")
    stream_whole_feed(spark, data_dir, target or fresh_subdir(spark, "weather_stream_fact"), state_dir)
    log = spark.read.schema(GATE_LOG).parquet(f"{state_dir}/gate")
    return log.select(F.col("batch").alias("micro_batch"), *[f.name for f in log.schema if f.name != "batch"])
