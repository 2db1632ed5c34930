"""Surrogate key generation without a global sort.

Keys are derived from the data or a row's position in its file, never from task execution order.
A task that is retried after an executor failure generates the same keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.lookups import lookup
from matchmart.session import shuffle_partitions
from matchmart.sources.scratch import ensure_parquet_scan

BUCKETS_PER_PARTITION = 32
# Broadcast the offsets of up to this many buckets or files. Larger sets use a shuffle join.
MAX_BROADCAST_OFFSETS = 200_000


def unique_keys(
    members: DataFrame,
    key: str,
    natural_key: Sequence[str],
    after: int = 0,
    day: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Assign each row a unique key greater than ``after`` in a single pass, allowing gaps.

    Members are hashed into evenly sized buckets, and keys are interleaved across buckets. Rows must
    be unique on ``natural_key`` plus ``day``, if given; a member's keys then increase by day.
    Setting ``buckets`` makes the keys independent of cluster size.
    """
    buckets = buckets or _get_bucket_count(members)
    numbered = _number_within_buckets(
        members, natural_key, buckets, [day] if day else []
    )
    return _with_key(numbered, key, f"_place * {buckets} + _block", after)


def dense_keys(
    members: DataFrame, key: str, natural_key: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive keys from ``after`` + 1 to rows that are unique on ``natural_key``.

    Compared with ``unique_keys``, this requires an additional row count per bucket.
    """
    buckets = _get_bucket_count(members)
    numbered = _number_within_buckets(members, natural_key, buckets)
    return _with_key(
        _with_offsets(numbered, "count(*)", buckets), key, "_offset + _place", after
    )


def number_rows(rows: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Number rows that have no natural key by their position in their Parquet files.

    Rows are not shuffled, so duplicates cannot cause skew. The numbers are consecutive except for
    rows filtered out of the scan. Input that is not a Parquet scan is materialized first.
    """
    rows = ensure_parquet_scan(rows)
    numbered = rows.selectExpr(
        "*", "_metadata.file_path AS _block", "_metadata.row_index AS _place"
    )
    num_files = len(rows.inputFiles())
    if num_files <= 1:
        return _with_key(numbered, key, "_place", after)
    with_offsets = _with_offsets(numbered, "max(_place) + 1", num_files)
    return _with_key(with_offsets, key, "_offset + _place", after)


def _get_bucket_count(rows: DataFrame) -> int:
    return BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)


def _number_within_buckets(
    rows: DataFrame,
    natural_key: Sequence[str],
    buckets: int,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add the hash bucket as ``_block`` and the 0-based row number within it as ``_place``."""
    hashed = rows.selectExpr("*", f"xxhash64({', '.join(natural_key)}) AS _hash")
    order_by = ", ".join(["_hash", *natural_key, *tiebreakers])
    row_index = f"row_number() OVER (PARTITION BY _block ORDER BY {order_by}) - 1L"
    bucketed = hashed.selectExpr("*", f"pmod(_hash, {buckets}) AS _block")
    return bucketed.selectExpr("* EXCEPT (_hash)", f"{row_index} AS _place")


def _with_offsets(rows: DataFrame, size: str, num_blocks: int) -> DataFrame:
    """Add the total ``size`` of all preceding blocks as ``_offset``.

    The unpartitioned window processes only one row per block.
    """
    sizes = rows.groupBy("_block").agg(F.expr(f"{size} AS _size"))
    offsets = sizes.selectExpr(
        "_block", "sum(_size) OVER (ORDER BY _block) - _size AS _offset"
    )
    if num_blocks <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    return lookup(rows, offsets, ["_block"], match_nulls=True)


def _with_key(rows: DataFrame, key: str, number: str, after: int) -> DataFrame:
    keyed = rows.withColumn(key, F.expr(f"{number} + {after} + 1"))
    return keyed.drop("_block", "_place", "_offset")
