"""Spark session configuration and parallelism helpers for the jobs."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, task startup and code generation take longer than processing the data.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "4m",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
}

# Streams accept arbitrarily late data, so their state would outgrow a long-running job's heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Sorting or grouping this many narrow rows takes about 200 MB of memory.
ROWS_PER_TASK = 2_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``; spark-submit sets the master if it is omitted."""
    builder = SparkSession.builder.appName("lectern").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def compute_num_partitions(spark: SparkSession, rows: float) -> int:
    """Return ``get_parallelism``, raised as needed to keep partitions within ``ROWS_PER_TASK``."""
    return max(get_parallelism(spark), math.ceil(rows / ROWS_PER_TASK))


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
