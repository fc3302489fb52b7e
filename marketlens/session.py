"""Where jobs write their tables, reports and streaming checkpoints.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses), so
every executor and a restarted driver see the same files. Only when the
session names none (a local test session) does :func:`work_dir` use one in
the session's warehouse folder and record it as the checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_FOLDER = "marketlens"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, choosing one only if none is set.

    A local session without one gets a folder in its warehouse. A cluster
    session must name a shared folder: a folder local to the driver would
    not be seen by executors or by a restarted driver.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir")
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster; "
                "jobs write their tables and streaming state there"
            )
        conf = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(conf)
    return (sc.getCheckpointDir() or conf).rstrip("/")


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Computes ``df`` once into a table in the checkpoint folder and reads it back.

    For inputs a job scans several times (model fitting, a table joined
    with itself): the written table survives the loss of executors, cuts
    the lineage, and keeps generated values fixed between scans. Writing
    Parquet computes the plan once (a reliable RDD checkpoint of an
    unpersisted plan would compute it twice).
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def open_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """While it lasts, a writing task keeps a file open for each of up to ``count`` partitions.

    Otherwise Spark sorts a task's rows by partition before it writes them,
    and holds them in memory for that. Rows of further partitions are still
    sorted, so the written table is the same.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(max(count, int(before or 0))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def work_dir(spark: SparkSession) -> str:
    """The package's folder inside the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{_PACKAGE_FOLDER}"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def recommended_conf() -> dict[str, str]:
    """Settings these jobs are designed for, for a session the caller owns.

    Adaptive execution picks broadcast joins from measured sizes (with the
    threshold as the bound), coalesces small shuffle partitions and splits
    skewed join partitions; RocksDB keeps streaming state off the JVM heap.
    A streaming query fixes its number of state partitions when it first
    starts (from ``spark.sql.shuffle.partitions`` at that moment), so start
    streaming jobs with a count sized for their state (a few hundred to a
    few thousand) rather than the batch value here.
    """
    return {
        # Start with many shuffle partitions and let adaptive execution
        # merge them to about the advisory size once real sizes are known.
        "spark.sql.shuffle.partitions": "8000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
        "spark.sql.files.maxPartitionBytes": "256MB",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
