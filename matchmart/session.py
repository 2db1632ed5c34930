"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.matchmart.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 2_000_000
BUCKETS = "spark.matchmart.buckets"
LARGE_INPUT_BYTES = "spark.matchmart.largeInputBytes"
DEFAULT_LARGE_INPUT_BYTES = 12 << 20
TASK_INPUT_BYTES = "spark.matchmart.taskInputBytes"
DEFAULT_TASK_INPUT_BYTES = 6 << 20
MAX_PARALLEL_STEPS = 8

RECOMMENDED_SETTINGS = {
    # Use AQE to split skewed join partitions and choose shuffled hash joins when sizes allow.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep one sketch per season and country in memory to avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Reduce per-query overhead: a load plans dozens of small queries, and streams repeat them
    # for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; master and sizing come from spark-submit."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None, memory: str = "4g"
) -> SparkSession:
    """Start a local session with input splits small enough to use all requested cores."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xms{memory}",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        # Skip .crc sidecar files, since Parquet has its own checksums.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("matchmart", {**local_settings, **(settings or {})})


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task may process. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def large_input_bytes(spark: SparkSession) -> int:
    """Return the on-disk input size above which plans run extra jobs to shuffle less data."""
    return int(spark.conf.get(LARGE_INPUT_BYTES, str(DEFAULT_LARGE_INPUT_BYTES)))


def task_input_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk bytes of a large input that one task may sort or aggregate."""
    return int(spark.conf.get(TASK_INPUT_BYTES, str(DEFAULT_TASK_INPUT_BYTES)))


def bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for tables in a new warehouse. Updates rewrite whole buckets."""
    return int(spark.conf.get(BUCKETS, str(max(1, shuffle_partitions(spark) // 2))))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    All steps finish before the first error is raised, so none keeps writing afterwards.
    """
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
