"""Session helpers.

The library never hard-codes a scratch location: shared folders come from the
session (``spark.checkpoint.dir``) or from the caller.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerlens", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, which also becomes Spark's checkpoint folder.

    A local session, where driver and executors are one process, gets a new temporary folder when the setting is
    absent. On a cluster that would scatter files over the machines, so there the missing setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set on this session")
        path = _local_scratch()
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


@cache
def _local_scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reusable(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder, so several consumers of ``df`` read it back
    instead of recomputing it."""
    shared_dir(spark)
    return df.checkpoint(eager=True)


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder below the shared folder and read it back: cuts lineage like a
    checkpoint, and tells the planner the true size, so that only small tables are broadcast."""
    path = fresh_subdir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Repartition an input that arrives in fewer partitions than the cluster has cores, so heavy per-row work
    (parsing) runs in parallel; inputs that are already split are left alone."""
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
