"""Shared test helpers for building small tables and comparing results."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchmart import expected, tables
from matchmart.schema import Table

SOURCE_TABLES = (
    tables.SEASONS,
    tables.COMPETITIONS,
    tables.STANDINGS,
    tables.MATCH_RESULTS,
    tables.PLAYER_STATS,
    tables.STANDING_SNAPSHOTS,
    tables.TEAM_VERSIONS,
    tables.CSV_LINES,
    tables.LOAD_LOG,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Iterable[Sequence | Mapping]


def make_arrow_table(ddl: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    columns = (column.split() for column in ddl.split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema: Table | str, rows: Rows) -> DataFrame:
    ddl = schema.ddl if isinstance(schema, Table) else schema
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_source_tables(folder: Path, **content: Rows) -> str:
    """Write source tables as Parquet. Omitted tables are created empty if they do not exist."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        path = folder / f"{table.name}.parquet"
        if table.name in content or not path.exists():
            pq.write_table(
                make_arrow_table(table.ddl, content.pop(table.name, [])), path
            )
    assert not content, f"unknown tables: {list(content)}"
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(folder) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, query: Callable, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that the result's columns, types and rows match the query's reference SQL."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    connection.register(
        "actual", arrow_table.drop_columns(expected.open_columns(query))
    )
    connection.sql(f"CREATE OR REPLACE TEMP TABLE stated AS {expected.load_sql(query)}")
    actual = connection.table("actual")
    reference = connection.table("stated")
    assert actual.columns == reference.columns, (actual.columns, reference.columns)
    assert actual.types == reference.types, (actual.types, reference.types)
    missing = connection.sql(
        "FROM stated EXCEPT ALL FROM actual ORDER BY ALL LIMIT 3"
    ).fetchall()
    extra = connection.sql(
        "FROM actual EXCEPT ALL FROM stated ORDER BY ALL LIMIT 3"
    ).fetchall()
    assert not missing and not extra, f"missing {missing}, surplus {extra}"
