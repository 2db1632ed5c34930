"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matchmart.sources.files import HadoopFileSystem

SHARED_FOLDER_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='matchmart-')}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use as a default output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder, to be deleted on application exit."""
    shared_folder = get_shared_folder(spark)
    return HadoopFileSystem(spark, shared_folder).temporary_folder(shared_folder)


def materialize(df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files are deleted on application exit.

    This truncates the lineage and gives the planner accurate sizes for choosing a join strategy.
    """
    return _store(df, create_scratch_folder(df.sparkSession), partition_cols)


class IterationCheckpointer:
    """Checkpoints each iteration's state and deletes it as soon as the next one is written."""

    def __init__(self, spark: SparkSession):
        self._shared = get_shared_folder(spark)
        self._files = HadoopFileSystem(spark, self._shared)
        self._current: str | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state``. The previously returned DataFrame must not be read afterwards."""
        folder = self._files.temporary_folder(self._shared)
        checkpoint = _store(state, folder)
        if self._current:
            self._files.release(self._current)
        self._current = folder
        return checkpoint


def _store(df: DataFrame, folder: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    df.write.partitionBy(*partition_cols).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def ensure_parquet_scan(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already a Parquet scan with only filters and projections."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return df if is_scan else materialize(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
