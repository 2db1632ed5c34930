"""Scale task counts with input size to keep the amount of data per task bounded.

Spark sizes scans and shuffles by compressed bytes. Rows of small numbers and repeated strings are
ten to twenty times larger in a sort or hash table, where a default-sized task exhausts its heap.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchmart.session import large_input_bytes, task_input_bytes

# Spark reports a source of unknown size as larger than this.
_UNKNOWN_BYTES = 1 << 60
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
# A scan only sorts rows by partition, so it can handle this multiple of the target task input size.
_SHARES_PER_SPLIT = 3


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the DataFrame's sources, ignoring those of unknown size."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_large(*inputs: DataFrame) -> bool:
    """Return whether any input is large enough to justify extra jobs to avoid shuffling it."""
    return any(
        estimate_input_bytes(df) > large_input_bytes(df.sparkSession) for df in inputs
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count needed to keep the cluster busy and bound the input per task."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // task_input_bytes(spark),
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition large input by ``keys``, which should not be heavily skewed.

    Aggregations and windows whose keys include these then run in bounded tasks without another
    shuffle. This skips map-side aggregation, which gains little on high-cardinality keys.
    """
    return df.repartition(estimate_task_count(df), *keys) if is_large(df) else df


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file split size so that each task can sort its split in memory.

    A partitioned write sorts all of a task's rows, and rebalancing cannot split the block that one
    scan task sends to one partition. The session setting is only lowered, and is restored on exit.
    """
    max_split_bytes = _SHARES_PER_SPLIT * task_input_bytes(spark)
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= max_split_bytes
    ):
        yield
        return
    original_value = spark.conf.get(_SPLIT_BYTES)
    spark.conf.set(_SPLIT_BYTES, str(max_split_bytes))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_BYTES, original_value)
