"""Uniform random shuffle into shards of exact sizes, using a communication matrix (Gustedt, 2003).

Rows are hash-partitioned. The number of rows each partition sends to each shard is sampled from
the multivariate hypergeometric distribution, matching a uniform permutation. Each partition then
permutes its rows and assigns them to shards by those counts, and each shard permutes its own rows.

Only the matrix is sampled on the driver. All other randomness comes from hashing the seed and the
rows, so the result is independent of the input layout and the cluster, and task retries are
deterministic.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.sources.files import HadoopFileSystem
from matchmart.sources.scratch import create_scratch_folder

MAX_MATRIX_CELLS = 2_000_000
_MIN_PARTS = 1024
_ROWS_PER_PART = 50_000
# NumPy's hypergeometric sampler requires a population of less than one billion.
_MAX_HYPERGEOMETRIC_POPULATION = 500_000_000


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    keys: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a uniformly random ``shard`` and ``slot``, both consecutive from 0.

    Shard row counts differ by at most one, with the larger shards first. ``keys`` are the columns
    that identify a row. Rows with duplicate keys each get their own slot, in arbitrary relative
    order. Nulls and texts of any length are supported. Existing ``shard`` and ``slot`` columns are
    replaced, all other columns are preserved, and empty input returns an empty result.
    """
    if not 1 <= num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must lie between 1 and {MAX_MATRIX_CELLS}")
    num_partitions = min(
        max(_MIN_PARTS, df.count() // _ROWS_PER_PART), MAX_MATRIX_CELLS // num_shards
    )
    row_hash = F.xxhash64(F.lit(seed), *keys)
    partitioned = df.select(
        F.struct("*").alias("row"),
        row_hash.alias("ticket"),
        F.pmod(row_hash, num_partitions).alias("part"),
    )
    partition_sizes = np.zeros(num_partitions, np.int64)
    for partition, size in partitioned.groupBy("part").count().collect():
        partition_sizes[partition] = size
    matrix = sample_allocation_matrix(
        partition_sizes, num_shards, np.random.default_rng(seed)
    )

    sharded = _assign_shards(
        partitioned, _matrix_to_dataframe(df.sparkSession, matrix), seed
    )
    permuted = _permute_shards(sharded, slices=-(-num_partitions // num_shards))
    input_cols = (
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return permuted.select(*input_cols, "shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by ``shard``. File names sort in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def sample_allocation_matrix(
    partition_sizes: np.ndarray, num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows that each partition sends to each shard."""
    base_size, remainder = divmod(int(partition_sizes.sum()), num_shards)
    capacity = base_size + (np.arange(num_shards) < remainder)
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for partition in np.flatnonzero(partition_sizes):
        # Sampling from a random subset of the free slots is equivalent to sampling from all.
        population = rng.binomial(
            capacity, min(1, _MAX_HYPERGEOMETRIC_POPULATION / capacity.sum())
        )
        matrix[partition] = rng.multivariate_hypergeometric(
            population, partition_sizes[partition]
        )
        capacity -= matrix[partition]
    return matrix


def _matrix_to_dataframe(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Load each partition's cumulative shard counts into Spark via the shared scratch folder."""
    path = f"{create_scratch_folder(spark)}/matrix.json"
    cumulative_counts = enumerate(matrix.cumsum(axis=1).tolist())
    lines = (
        json.dumps({"part": partition, "ends": ends})
        for partition, ends in cumulative_counts
    )
    HadoopFileSystem(spark, path).create_text(path, "\n".join(lines))
    return spark.read.schema("part long, ends array<long>").json(path)


def _assign_shards(partitioned: DataFrame, matrix: DataFrame, seed: int) -> DataFrame:
    """Permute each partition, allocate its rows to shards and generate new random sort keys."""
    rank = F.row_number().over(Window.partitionBy("part").orderBy("ticket"))
    ranked = partitioned.withColumn("rank", rank).join(F.broadcast(matrix), "part")
    return ranked.select(
        "row",
        F.size(F.filter("ends", lambda end: end < F.col("rank"))).alias("shard"),
        F.xxhash64(F.lit(seed), "part", "rank").alias("ticket"),
        F.struct("part", "rank").alias("origin"),
    )


def _permute_shards(sharded: DataFrame, slices: int) -> DataFrame:
    """Number each shard's rows in random order, in slices so that no task holds a whole shard."""
    sliced = sharded.withColumn("slice", F.pmod("ticket", slices))
    slice_sizes = sliced.groupBy("shard", "slice").count()
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("slice"))
    offsets = slice_sizes.select(
        "shard", "slice", (running_total - F.col("count")).alias("before")
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("ticket", "origin")
    )
    ranked = sliced.withColumn("rank", rank).join(
        F.broadcast(offsets), ["shard", "slice"]
    )
    return ranked.withColumn("slot", F.col("before") + F.col("rank") - 1)
