"""Skew-tolerant many-to-one lookup joins.

A single join key may account for a large share of the rows. Adaptive query execution (AQE) splits
a skewed key across tasks, but only when both sides of the join come directly from a shuffle and
nothing downstream relies on its partitioning. A plain join often does not qualify, for example when
one side was just aggregated or joined on the same key. Every join here therefore also compares a
hash of the key in a dedicated column that nothing else is partitioned by. The hash is also faster
to sort than string keys.

No broadcast hints are used: Spark broadcasts when the measured size allows and shuffles otherwise.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column names shared by both sides, or a mapping from left to right column names.
JoinKeys = Sequence[str] | Mapping[str, str]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    prefix: str = "",
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``dimension``, adding the dimension's non-key columns.

    ``prefix`` is prepended to the added column names to support role-playing dimensions.
    ``where`` is an extra join condition and may reference the added columns. Null keys match only
    if ``match_nulls`` is set. Also set it when the dimension is an aggregate of ``df``: otherwise
    the null filter makes the two plans differ, and Spark computes ``df`` twice.
    """
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    left_types = dict(df.dtypes)
    # Equal values have equal hashes only if they have the same type.
    cast_keys = (
        f"try_cast(`{right}` AS {left_types[left]})"
        for left, right in join_keys.items()
    )
    temp_prefix = "_lookup"
    while any(name.lower().startswith(temp_prefix) for name in left_types):
        temp_prefix += "_"
    left_df = df.selectExpr(
        "*", f"hash({', '.join(f'`{left}`' for left in join_keys)}) AS {temp_prefix}1"
    )
    key_aliases = {right: f"{temp_prefix}_{right}" for right in join_keys.values()}
    right_df = dimension.selectExpr(
        *(
            f"`{name}` AS `{key_aliases.get(name, prefix + name)}`"
            for name in dimension.columns
        ),
        f"hash({', '.join(cast_keys)}) AS {temp_prefix}2",
    )
    equality_op = "<=>" if match_nulls else "="
    key_conditions = (
        f"`{left}` {equality_op} `{key_aliases[right]}`"
        for left, right in join_keys.items()
    )
    condition = F.expr(
        " AND ".join([f"{temp_prefix}1 = {temp_prefix}2", *key_conditions])
    )
    joined = left_df.join(
        right_df, condition if where is None else condition & where, how
    )
    return joined.drop(f"{temp_prefix}1", f"{temp_prefix}2", *key_aliases.values())


def only_in(
    df: DataFrame, keys_df: DataFrame, on: JoinKeys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key is in ``keys_df`` (left semi join)."""
    return lookup(df, keys_df, on, "left_semi", match_nulls=match_nulls)


def not_in(
    df: DataFrame, keys_df: DataFrame, on: JoinKeys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``keys_df`` (left anti join)."""
    return lookup(df, keys_df, on, "left_anti", match_nulls=match_nulls)


def lookup_via_map(
    df: DataFrame, lookup_df: DataFrame, on: str, value_col: str
) -> DataFrame:
    """Add one column from a small, bounded lookup table, dropping unmatched rows.

    The table is collected into a map in a scalar subquery. The planner estimates a join's size as
    the product of its inputs, which would make a small result look too large to broadcast in the
    next join.
    """
    lookup_map = lookup_df.agg(
        F.map_from_entries(F.collect_list(F.struct(on, value_col)))
    ).scalar()
    return df.withColumn(value_col, lookup_map[F.col(on)]).filter(
        F.col(value_col).isNotNull()
    )


def attach_constant_key(
    df: DataFrame, dimension: DataFrame, condition: Column, key: str
) -> DataFrame:
    """Add the key of the single dimension row matching ``condition`` as a constant column.

    Raises ``LookupError`` unless exactly one row matches, since in a join no match would silently
    drop all fact rows and multiple matches would duplicate them.
    """
    matched = dimension.filter(condition).select(key).take(2)
    if len(matched) != 1:
        raise LookupError(
            f"{'several members match' if matched else 'no member matches'} {condition}"
        )
    return df.withColumn(
        key, F.lit(matched[0][key]).cast(dimension.schema[key].dataType)
    )
