"""Skew-aware selection, ranking and ordering of rows within groups.

A window function sends a whole group to one task. That is the cheapest plan, so it is used for
normal-sized groups. Groups above ``spark.matchmart.maxGroupRows`` are detected by ``find_hot_keys``
and use a more expensive distributed plan that gives exactly the same result.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchmart.operators.lookups import lookup, not_in, only_in
from matchmart.session import max_group_rows, shuffle_partitions
from matchmart.sources.scratch import ensure_parquet_scan, materialize

Order = Sequence[Column | str]
WindowColumnsFn = Callable[[WindowSpec], Mapping[str, Column]]

# Broadcast up to this many hot keys. Larger sets are materialized and joined like any other table.
MAX_BROADCAST_KEYS = 10_000


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, with nulls lowest.

    The remaining columns break ties, so the result is deterministic. Each input partition is
    reduced before the shuffle. ``extra_aggs`` are additional aggregates over all rows of the key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_row = F.expr(f"max(struct({', '.join([*order_by, *other_cols])})) AS _greatest")
    grouped = df.groupBy(*keys).agg(max_row, *extra_aggs)
    return grouped.selectExpr("* EXCEPT (_greatest)", "_greatest.*")


def aggregate_grouping_sets(
    df: DataFrame, groupings: Sequence[Sequence[str]], *aggs: Column
) -> list[DataFrame]:
    """Return one aggregated DataFrame per grouping set, materialized from a single scan.

    A task holds the union of the groups of all grouping sets, not their Cartesian product.
    """
    keys = list(dict.fromkeys(name for grouping in groupings for name in grouping))
    grouped = df.groupingSets(groupings, *keys).agg(
        *aggs, F.grouping_id().alias("_grouping")
    )
    materialized = materialize(grouped, ["_grouping"])

    def select_grouping(grouping: Sequence[str]) -> DataFrame:
        excluded_keys = [name for name in keys if name not in grouping]
        # The grouping id has one bit set for each excluded key.
        grouping_id = sum(
            2**bit for bit, name in enumerate(reversed(keys)) if name in excluded_keys
        )
        return materialized.filter(F.col("_grouping") == grouping_id).drop(
            "_grouping", *excluded_keys
        )

    return [select_grouping(grouping) for grouping in groupings]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit to each input partition before the shuffle, so a large group is never
    sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def enable_shuffle_reuse(aggregated: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Avoid computing an aggregate twice when it is joined to its own summary.

    Spark reuses a shuffle only if both branches read the same columns from it. This filter keeps
    every row, as the ``measures`` are never null, but prevents column pruning in either branch.
    """
    return aggregated.filter(" AND ".join(f"{name} IS NOT NULL" for name in measures))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows, or None if there are none.

    ``threshold`` defaults to the maximum group size for a task. ``df`` need not be the data to be
    processed: any cheaper table with at least as many rows per key works, such as the input of a
    filter or an aggregate.
    """
    spark = df.sparkSession
    is_hot = F.col("count") > (
        max_group_rows(spark) if threshold is None else threshold
    )
    hot_keys = df.groupBy(*keys).count().filter(is_hot).drop("count")
    collected = hot_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if collected.num_rows > MAX_BROADCAST_KEYS:
        return materialize(hot_keys)
    return (
        F.broadcast(spark.createDataFrame(collected, hot_keys.schema))
        if collected.num_rows
        else None
    )


def apply_by_group_size(
    df: DataFrame,
    hot_keys: DataFrame | None,
    cold_fn: Callable[[DataFrame], DataFrame],
    hot_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot_fn`` to the groups in ``hot_keys`` and ``cold_fn`` to all others."""
    if hot_keys is None:
        return cold_fn(df)
    # Both branches read the input, so materialize it to run upstream joins and aggregates once.
    df = ensure_parquet_scan(df)
    cold_df = not_in(df, hot_keys, hot_keys.columns, match_nulls=True)
    hot_df = only_in(df, hot_keys, hot_keys.columns, match_nulls=True)
    return cold_fn(cold_df).unionByName(hot_fn(hot_df))


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    hot_keys: DataFrame | None,
    *,
    position: str | None = None,
    running: Mapping[str, Column] | None = None,
    highest: Mapping[str, Column] | None = None,
    nearby: WindowColumnsFn | None = None,
    reach: int = 1,
) -> DataFrame:
    """Add columns computed over an ordered window within each group.

    ``order_by`` must have no ties. ``position`` names a 1-based row number column. ``running`` and
    ``highest`` define cumulative sums and maxima of non-null values, including the current row.
    ``nearby`` builds window functions, such as ``lag``, with an offset of at most ``reach`` rows.
    """
    position = position or "_position"
    running_aggs = _RunningAggregates(
        {position: F.lit(1), **(running or {})}, highest or {}
    )

    def apply_local(cold_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        offset_cols = nearby(window) if nearby else {}
        return cold_df.withColumns({**running_aggs.so_far(window), **offset_cols})

    def apply_distributed(hot_df: DataFrame) -> DataFrame:
        with_aggs = _add_running_aggregates_by_range(
            hot_df, keys, order_by, running_aggs
        )
        return (
            _apply_windows_by_block(with_aggs, keys, position, nearby, reach)
            if nearby
            else with_aggs
        )

    return apply_by_group_size(df, hot_keys, apply_local, apply_distributed).drop(
        "_position"
    )


def rank_distinct_values(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_col: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Rank each group's distinct values as 1 plus the total ``count`` of all higher values.

    Ties are aggregated before the shuffle, so only distinct values are sorted.
    """
    totals = value_counts.groupBy(*keys, value_col).agg(F.sum("count").alias("count"))
    cumulative = add_window_columns(
        totals,
        keys,
        [F.desc(value_col)],
        hot_keys,
        running={"_reached": F.col("count")},
    )
    return cumulative.selectExpr(
        *keys, value_col, f"_reached - count + 1 AS {rank_col}"
    )


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_col: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a higher ``value_col``."""

    def rank_local(cold_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
        return cold_df.withColumn(rank_col, F.rank().over(window).cast("bigint"))

    def rank_distributed(hot_df: DataFrame) -> DataFrame:
        ranks = rank_distinct_values(
            hot_df.groupBy(*keys, value_col).count(),
            keys,
            value_col,
            rank_col,
            hot_keys,
        )
        return lookup(hot_df, ranks, [*keys, value_col], match_nulls=True)

    return apply_by_group_size(df, hot_keys, rank_local, rank_distributed)


class _RunningAggregates(NamedTuple):
    sums: Mapping[str, Column]
    maxima: Mapping[str, Column]

    def aggregates(self) -> dict[str, Column]:
        return {
            **{name: F.sum(value) for name, value in self.sums.items()},
            **{name: F.max(value) for name, value in self.maxima.items()},
        }

    def so_far(
        self, window: WindowSpec, last_row: int = Window.currentRow
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, last_row)
        return {
            name: aggregate.over(frame) for name, aggregate in self.aggregates().items()
        }


def _add_running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    running_aggs: _RunningAggregates,
) -> DataFrame:
    """Compute running aggregates per range partition, then merge in those of earlier partitions."""
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    # Range bounds are resampled on every evaluation, so materialize to keep partition ids stable.
    materialized = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    partition_keys = [*keys, "_slice"]
    with_local_aggs = materialized.withColumns(
        running_aggs.so_far(Window.partitionBy(*partition_keys).orderBy(*order_by))
    )

    partition_totals = materialized.groupBy(*partition_keys).agg(
        *(agg.alias(c) for c, agg in running_aggs.aggregates().items())
    )
    carry_aggs = _RunningAggregates(
        *({name: F.col(name) for name in names} for names in running_aggs)
    )
    preceding_totals = partition_totals.withColumns(
        carry_aggs.so_far(Window.partitionBy(*keys).orderBy("_slice"), last_row=-1)
    )
    return (
        lookup(
            with_local_aggs,
            preceding_totals,
            partition_keys,
            prefix="_carried_",
            match_nulls=True,
        )
        .withColumns(
            {c: F.expr(f"{c} + coalesce(_carried_{c}, 0)") for c in running_aggs.sums}
        )
        .withColumns({c: F.greatest(c, f"_carried_{c}") for c in running_aggs.maxima})
        .select(*with_local_aggs.drop("_slice").columns)
    )


def _apply_windows_by_block(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    nearby: WindowColumnsFn,
    reach: int,
) -> DataFrame:
    """Evaluate windows in blocks of consecutive rows with ``reach`` rows of overlap per side."""
    block_size = max(max_group_rows(df.sparkSession), reach)
    row_block, first_block, last_block = (
        f"({position} + {offset}) div {block_size}" for offset in (0, -reach, reach)
    )
    replicated = df.withColumn(
        "_block", F.explode(F.expr(f"sequence({first_block}, {last_block})"))
    )
    window = Window.partitionBy(*keys, "_block").orderBy(position)
    return (
        replicated.withColumns(dict(nearby(window)))
        .filter(f"_block = {row_block}")
        .drop("_block")
    )
