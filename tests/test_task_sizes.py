"""Test that large inputs add tasks without changing task size or results, using synthetic data."""

import re

import pytest
from pyspark.sql import functions as F

from matchmart import tables
from matchmart.catalog import all_queries
from matchmart.operators import sizing
from matchmart.session import LARGE_INPUT_BYTES, TASK_INPUT_BYTES
from matchmart.sources.scratch import materialize
from tests.support import values

QUERIES = all_queries()


@pytest.fixture(autouse=True)
def everything_is_large(configure):
    configure(LARGE_INPUT_BYTES, 0)


@pytest.fixture
def dealt_by(capsys):
    """Return a helper that extracts the keys of shuffles with an explicit partition count."""

    def get_shuffle_keys(df):
        df.explain()
        plan = capsys.readouterr().out
        shuffles = re.findall(
            r"hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", plan
        )
        return {tuple(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles}

    return get_shuffle_keys


@pytest.fixture
def largest_file(spark, warehouse):
    """Return a helper that writes a table and counts the rows in its largest output file.

    The input is a single file with 4,000 rows for one competition.
    """

    def write_and_get_max_file_rows(table, unique_column):
        int_literals = {
            name: F.lit(1)
            for name, dtype in table.types.items()
            if dtype.endswith("int")
        }
        string_literals = {
            name: F.lit("a") for name, dtype in table.types.items() if dtype == "string"
        }
        df = spark.range(0, 4000, 1, 1).withColumns(
            int_literals | string_literals | {unique_column: F.col("id")}
        )
        stored_df = warehouse.begin().replace(table, materialize(df))
        row_counts = [
            n
            for (n,) in values(stored_df.groupBy(F.input_file_name()).count(), "count")
        ]
        assert sum(row_counts) == 4000
        return max(row_counts)

    return write_and_get_max_file_rows


def test_large_competition_source_write_is_split_across_tasks(largest_file):
    assert largest_file(tables.SOURCE_PLAYERS, "player_id") < 1000


def test_large_competition_fact_write_is_split_across_tasks(largest_file):
    assert largest_file(tables.FACT_PLAYER_SEASON, "player_id") < 1000


def test_partition_count_scales_linearly_with_input_size(spark, configure):
    df = materialize(spark.range(50_000))
    configure(TASK_INPUT_BYTES, sizing.estimate_input_bytes(df) // 20)
    repartitioned_dfs = (
        sizing.spread(input_df, ["id"]) for input_df in (df, df.union(df))
    )
    assert [output_df.rdd.getNumPartitions() for output_df in repartitioned_dfs] == [
        20,
        40,
    ]
