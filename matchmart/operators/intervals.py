"""As-of join that looks up the version of a dimension member in effect on a given date.

A range join would pair every row of a member with every one of its versions. Instead, a short
history is collected into a single array that each row filters. A long history is decomposed into
aligned blocks of 1, 2, 4, ... days, so the versions covering a date are found with an equi-join on
one block per size. In both cases each row has at most one match, so the join never fans out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.checks import union_all
from matchmart.operators.groups import find_hot_keys
from matchmart.operators.lookups import lookup, not_in, only_in
from matchmart.operators.scd import Type6Spec
from matchmart.sources.scratch import ensure_parquet_scan, materialize

# Members with more versions than this are treated as hot keys and use the block search.
MAX_LISTED_VERSIONS = 200
# Dates are 32-bit day numbers, so this many block sizes are enough to cover any interval.
_BLOCK_SIZES = 32


def as_of_join(
    rows: DataFrame,
    day: str,
    versions: DataFrame,
    spec: Type6Spec,
    roles: Mapping[str, Mapping[str, str]],
    columns: Sequence[str],
) -> DataFrame:
    """Add the key and ``columns`` of the version in effect on each row's ``day``, or nulls if none.

    ``roles`` maps each output column prefix to its join keys (input column to member column).
    If versions overlap, the one with the highest key is used.
    """
    output_cols = [spec.key, *columns]
    valid_versions = versions.filter("valid_from <= valid_to").select(
        *spec.member, F.struct(*output_cols, "valid_from", "valid_to").alias("_version")
    )
    hot_matches = None
    if (
        hot_keys := find_hot_keys(versions, spec.member, MAX_LISTED_VERSIONS)
    ) is not None:
        rows = ensure_parquet_scan(rows)
        lookup_keys = union_all(
            rows.select(*on, day).toDF(*on.values(), "_day") for on in roles.values()
        )
        days = only_in(lookup_keys, hot_keys, spec.member).distinct()
        hot_matches = materialize(
            _search_blocks(
                only_in(valid_versions, hot_keys, spec.member), days, spec.member
            )
        )
        valid_versions = not_in(valid_versions, hot_keys, spec.member)
    version_arrays = valid_versions.groupBy(*spec.member).agg(
        F.collect_list("_version").alias("_listed")
    )
    effective_version = F.expr(
        f"array_max(filter(_listed, v -> {day} BETWEEN v.valid_from AND v.valid_to))"
    )

    for prefix, on in roles.items():
        joined = lookup(rows, version_arrays, on, "left").withColumn(
            "_found", effective_version
        )
        if hot_matches is not None:
            joined = lookup(joined, hot_matches, {**on, day: "_day"}, "left")
            joined = joined.withColumn("_found", F.coalesce("_found", "_version"))
        rows = joined.selectExpr(
            *rows.columns, *(f"_found.{name} AS {prefix}{name}" for name in output_cols)
        )
    return rows


def _search_blocks(
    versions: DataFrame, days: DataFrame, member: Sequence[str]
) -> DataFrame:
    """Return the highest ``_version`` covering each ``_day``, for member histories of any length.

    Among the same-size blocks inside an interval, only the first and last can be left uncovered by
    the next larger size, so each version expands to at most two blocks per size.
    """
    explode_sizes = f"explode(sequence(0, {_BLOCK_SIZES - 1})) AS _size"
    block_keys = [*member, "_size", "_block"]
    max_version = F.max("_version").alias("_version")
    block_ranges = versions.selectExpr("*", explode_sizes).selectExpr(
        "*",
        "shiftright(unix_date(_version.valid_from) - 1L, _size) + 1 AS _first",
        "shiftright(unix_date(_version.valid_to) + 1L, _size) - 1 AS _last",
    )
    stack_boundaries = (
        "stack(2, _first, _first & 1 = 1, _last, _last & 1 = 0) AS (_block, _unpaired)"
    )
    version_blocks = (
        block_ranges.filter("_first <= _last")
        .selectExpr("*", stack_boundaries)
        .filter("_unpaired")
    )
    probes = days.selectExpr("*", explode_sizes).withColumn(
        "_block", F.expr("shiftright(bigint(unix_date(_day)), _size)")
    )
    matched = lookup(
        probes, version_blocks.groupBy(*block_keys).agg(max_version), block_keys
    )
    return matched.groupBy(*member, "_day").agg(max_version)
