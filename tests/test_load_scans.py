"""Tests for the table scan counts and output correctness of large loads. All rows are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from matchmart import tables
from matchmart.operators import groups
from matchmart.plans import dimensions, facts, queries, source_tables, star
from matchmart.session import LARGE_INPUT_BYTES
from matchmart.sources.delivered import SourceReader
from matchmart.sources.scratch import materialize
from matchmart.sources.warehouse import Snapshot
from tests.support import (
    assert_matches_sql,
    write_source_tables,
    make_df,
    connect_duckdb,
    values,
)

PLAYERS = [
    ("Alder", "Al", "Forward"),
    ("Alder", "Al", "Forward"),
    ("Alder", "Bo", "Keeper"),
    ("Birch", "Cyril", "Keeper"),
    ("ALDER ", "AL", "forward"),
    ("Birch", None, "Sweeper"),
    ("Birch", "Dee", None),
    ("Elm", "Cyril", "Keeper"),
    (None, "Cyril", "Keeper"),
]


@pytest.fixture(autouse=True)
def everything_is_large(configure):
    configure(LARGE_INPUT_BYTES, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def data(spark, tmp_path):
    folder = write_source_tables(
        tmp_path / "delivered",
        seasons=[("first", date(2020, 8, 1))],
        competitions=[(1, "North", None, "first")],
        standings=[
            {"competition_id": 1, "team": team} for team in ("Alder", "Birch", None)
        ],
        match_results=[(1, 1, None, "Alder", "2:0", "Birch", None)],
        player_stats=[
            (1, team, "9", name, position, *["1"] * 6)
            for team, name, position in PLAYERS
        ],
    )
    return SourceReader(spark, folder)


@pytest.fixture
def meter(spark, monkeypatch):
    """Return a class that counts the rows Spark reads from a DataFrame or a stored table."""

    class RowCounter:
        def __init__(self):
            self.rows = accumulator = spark.sparkContext.accumulator(0)
            self._passes = F.udf(
                lambda: accumulator.add(1) or True, "boolean"
            ).asNondeterministic()

        def watch(self, df):
            return df.filter(self._passes())

        def watch_stored(self, target_table):
            original_read = Snapshot.read

            def read_and_count(snapshot, table, near=None):
                df = original_read(snapshot, table, near)
                return self.watch(df) if table == target_table else df

            monkeypatch.setattr(Snapshot, "read", read_and_count)
            return self

    return RowCounter


@pytest.mark.parametrize(
    "content", [[], [(1, "a", None), (1, "a", None), (None, None, "b")]]
)
def test_grouping_sets_match_separate_aggregations(spark, content):
    df = make_df(spark, "x int, y string, z string", content)
    count = F.count("*").alias("n")
    groupings = [["x", "y"], ["z"], ["y"]]
    for keys, totals_df in zip(
        groupings, groups.aggregate_grouping_sets(df, groupings, count), strict=True
    ):
        assert values(totals_df) == values(df.groupBy(*keys).agg(count))


def test_reload_counts_player_rows_once(data, warehouse, meter, monkeypatch):
    def hash_with_collisions(table, columns=(), hashed_key=dimensions.hashed_key):
        if table.name != tables.DIM_PLAYER.name:
            return hashed_key(table, columns)
        return F.length("player").cast("bigint") + dimensions.FIRST_HASHED_KEY

    for module in (dimensions, facts):
        monkeypatch.setattr(module, "hashed_key", hash_with_collisions)
    load = warehouse.begin()
    dimensions.seed_seasons_and_leagues(load, data.competitions, data.seasons)
    source_tables.store_sources(load, *data.sources)
    source_counter = meter().watch_stored(tables.SOURCE_PLAYERS)
    dimension_counter = meter().watch_stored(tables.DIM_PLAYER)
    star.reload(load)
    # One scan each for the counts, the player dimension, the accepted rows and the rejected rows.
    assert source_counter.rows.value == 4 * len(PLAYERS)
    # Only key validation reads the five dimension rows back.
    assert dimension_counter.rows.value == 5
    positions = values(load.read(tables.DIM_POSITION), "position_name", "uses")
    assert positions == [("Forward", 2), ("Keeper", 4), ("Sweeper", 1), ("forward", 1)]
    fact_rows = values(
        star.read_player_facts(load, with_team=True), "team", "player", "position_name"
    )
    assert fact_rows == PLAYERS[:4]
    assert values(load.read(tables.REJECTED_PLAYERS), "team", "outcome") == [
        (None, "unknown_team"),
        ("ALDER ", "unknown_team"),
        ("Birch", "missing_value"),
        ("Birch", "missing_value"),
        ("Elm", "unknown_team"),
    ]


def test_first_load_numbers_player_rows_once(data, warehouse, meter):
    players_df = materialize(data.player_stats.repartition(2))
    source_counter = meter()
    load = warehouse.begin()
    lookup_dfs = (data.competitions, data.seasons)
    star.first_load(
        load,
        data.standings,
        data.match_results,
        source_counter.watch(players_df),
        *lookup_dfs
    )
    # One scan each for the counts, the player dimension, per-file ID offsets and the source write.
    assert source_counter.rows.value == 4 * len(PLAYERS)
    baseline_load = warehouse.begin()
    source_tables.store_sources(
        baseline_load, data.standings, data.match_results, players_df
    )
    columns_with_file = (
        "*",
        "regexp_extract(input_file_name(), 'part=([^/]+/part-[0-9]+)')",
    )
    stored_rows = values(load.read(tables.SOURCE_PLAYERS), *columns_with_file)
    assert stored_rows == values(
        baseline_load.read(tables.SOURCE_PLAYERS), *columns_with_file
    )
    assert len(stored_rows) == len(PLAYERS)


@pytest.mark.parametrize(
    "query", [queries.warehouse_first_load, queries.star_load_ignoring_case]
)
def test_first_load_handles_empty_tables(spark, tmp_path, query):
    folder = write_source_tables(tmp_path)
    assert_matches_sql(query(spark, folder), query, connect_duckdb(folder))


def test_facts_per_team_and_position_are_counted_in_one_scan(data, warehouse, meter):
    load = warehouse.begin()
    star.first_load(
        load, *data.sources, data.competitions, data.seasons, ignore_case=True
    )
    fact_counter = meter().watch_stored(tables.FACT_PLAYER_SEASON)
    counts_df = star.count_facts_per_member(load)
    assert_matches_sql(
        counts_df, queries.star_load_ignoring_case, connect_duckdb(data.folder)
    )
    # The five fact rows are scanned once for teams and positions, and once for players.
    assert fact_counter.rows.value == 2 * 5
