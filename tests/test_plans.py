"""Tests for query plans when no input is small enough to be broadcast automatically."""

import re

import pytest
from pyspark.sql import functions as F

from matchmart import tables
from matchmart.catalog import all_queries
from matchmart.history import queries as history
from matchmart.operators.lookups import lookup
from matchmart.quality import queries as quality
from matchmart.reports import queries as reports

READING_QUERIES = [
    *(
        q
        for q in all_queries().values()
        if q.__module__ in (reports.__name__, quality.__name__)
    ),
    history.history_as_of_matches,
    history.history_audit,
    history.history_changes,
    history.history_month_end,
    history.results_by_table_gap,
]


@pytest.fixture
def plan_of(configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_season_filter_prunes_fact_partitions(spark, warehouse, plan_of):
    fact = tables.FACT_PLAYER_SEASON
    with warehouse.load() as load:
        load.replace(
            fact,
            spark.range(3).withColumns({name: F.col("id") for name in fact.columns}),
        )
    joined_df = lookup(load.read(fact), spark.range(3).toDF("team_key"), ["team_key"])
    assert re.search(
        r"PartitionFilters: .*date_key#\d+ = 2",
        plan_of(joined_df.filter("date_key = 2")),
    )
