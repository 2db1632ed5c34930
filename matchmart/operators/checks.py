"""Queries that validate key and column constraints, which Parquet does not enforce.

Every check aggregates row counts by key before joining or comparing, so a skewed key costs no
more than any other.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.operators.lookups import not_in
from matchmart.schema import Field

PASSED_EXPR = "violations = 0 AS passed"


class IntegrityError(Exception):
    """Raised when a load would publish rows that violate a key or column constraint."""


class ForeignKey(NamedTuple):
    """A foreign key between two named tables. ``on`` maps the child's columns to the parent's."""

    child: str
    parent: str
    on: Mapping[str, str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_by(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Return each distinct key with its ``row_count``."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS row_count"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``. Nulls are treated as equal."""
    return count_by(df, keys).filter("row_count > 1")


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return each distinct row of ``child_df`` that has no parent, with its ``row_count``.

    A key containing a null matches no parent, so those rows are included.
    """
    return not_in(
        count_by(child_df, child_df.columns), parent_df.select(*on).distinct(), on
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row report counting the rows whose key is duplicated or contains a null."""
    is_violation = " OR ".join(["row_count > 1", *(f"{name} IS NULL" for name in keys)])
    totals = count_by(df, keys).selectExpr(
        "coalesce(sum(row_count), 0) AS total",
        f"coalesce(sum(row_count) FILTER (WHERE {is_violation}), 0) AS violations",
    )
    return totals.selectExpr("total AS row_count", "violations", PASSED_EXPR)


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Return one row per ``relation`` counting orphaned child rows, ignoring null keys.

    Each table is scanned once, and all foreign keys share one shuffle of distinct key values.
    """
    targets = list(
        dict.fromkeys((fk.parent, *fk.on.values()) for fk in foreign_keys.values())
    )
    key_cols = [
        f"key_{i}" for i in range(max(len(fk.on) for fk in foreign_keys.values()))
    ]
    key_refs = [
        (parent, i, -1, columns) for i, (parent, *columns) in enumerate(targets)
    ] + [
        (fk.child, targets.index((fk.parent, *fk.on.values())), i, list(fk.on))
        for i, fk in enumerate(foreign_keys.values())
    ]

    def build_key_struct(target: int, role: int, columns: list[str]) -> str:
        values = zip_longest(
            key_cols, (f"string({name})" for name in columns), fillvalue="''"
        )
        key_exprs = ", ".join(f"{value} AS {key_col}" for key_col, value in values)
        return f"struct({target} AS target, {role} AS role, {key_exprs})"

    def extract_keys(table: str) -> DataFrame:
        structs = ", ".join(
            build_key_struct(*ref) for name, *ref in key_refs if name == table
        )
        return tables[table].selectExpr(f"inline(array({structs}))").dropna()

    keys_df = union_all(map(extract_keys, dict.fromkeys(name for name, *_ in key_refs)))
    key_counts = keys_df.groupBy("target", *key_cols).agg(
        F.expr("any(role = -1) AS found"),
        *(
            F.expr(f"count_if(role = {i}) AS rows_{i}")
            for i in range(len(foreign_keys))
        ),
    )
    totals = ", ".join(
        f"""struct('{name}' AS relation, coalesce(sum(rows_{i}), 0) AS checked,
                   coalesce(sum(IF(found, 0, rows_{i})), 0) AS violations,
                   count_if(rows_{i} > 0 AND NOT found) AS missing_keys)"""
        for i, name in enumerate(foreign_keys)
    )
    report = key_counts.agg(F.expr(f"array({totals}) AS totals")).select(
        F.inline("totals")
    )
    return report.selectExpr("*", PASSED_EXPR)


def build_violation_conditions(field: Field, value: Column) -> dict[str, Column]:
    """Map each rule on the field to a condition that is true when ``value`` violates it."""
    conditions = {}
    if field.required:
        conditions["not_null"] = value.isNull()
    if field.max_length is not None:
        conditions["length"] = F.length(value) > field.max_length
    if field.bounds is not None:
        conditions["range"] = ~value.between(*field.bounds)
    return conditions


def check_columns(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Count violations in a single scan, returning one row per column and rule."""
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count_if(is_violation).alias("violations"),
        )
        for field in fields
        for rule, is_violation in build_violation_conditions(
            field, F.col(field.name)
        ).items()
    ]
    return df.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def require_no_violations(report: DataFrame) -> None:
    """Raise ``IntegrityError`` if a report with one row per check has any ``violations``."""
    failed_checks = report.filter("violations > 0").collect()
    if failed_checks:
        raise IntegrityError("; ".join(str(check.asDict()) for check in failed_checks))
