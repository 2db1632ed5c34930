"""Tests for the large-input load plans, using small synthetic tables with edge cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from matchmart import tables
from matchmart.plans import dimensions, facts
from matchmart.session import LARGE_INPUT_BYTES
from matchmart.sources.scratch import materialize
from tests.support import make_df, values


@pytest.fixture(autouse=True)
def everything_is_large(configure):
    configure(LARGE_INPUT_BYTES, 0)


def assert_hashed_one_to_one(pairs):
    pairs = set(pairs)
    keys, members = map(set, zip(*pairs, strict=True))
    assert len(keys) == len(members) == len(pairs)
    assert min(keys) >= dimensions.FIRST_HASHED_KEY


def test_members_with_hash_collisions_get_distinct_keys_and_facts(
    spark, warehouse, monkeypatch
):
    def hash_by_length(table, columns=()):
        name_col = "player" if "player" in table.natural_key else "team"
        return F.length(name_col).cast("bigint") + dimensions.FIRST_HASHED_KEY

    for module in (dimensions, facts):
        monkeypatch.setattr(module, "hashed_key", hash_by_length)
    squads = [("Ash", "Al"), ("Birch", "Bo"), ("Birch", "Cyril"), ("Elm", "Cyril")]
    rows = [
        (n, 1, team, 9, name, "Forward", *[0] * 6)
        for n, (team, name) in enumerate(squads)
    ]
    players_df = make_df(spark, tables.SOURCE_PLAYERS, rows)
    load = warehouse.begin()
    dimensions.seed_seasons_and_leagues(
        load,
        make_df(spark, tables.COMPETITIONS, [(1, "North", None, "first")]),
        make_df(spark, tables.SEASONS, [("first", date(2020, 8, 1))]),
    )
    dimensions.rebuild_players(load, materialize(players_df))
    dimensions.rebuild(
        load, tables.DIM_TEAM, players_df.select(*tables.TEAM).distinct(), hashed=True
    )
    facts.load_player_fact(load, players_df, facts.get_team_keys(load))
    joined_df = load.read(tables.FACT_PLAYER_SEASON).join(
        load.read(tables.DIM_TEAM), "team_key"
    )
    joined_df = joined_df.join(load.read(tables.DIM_PLAYER), "player_key")
    assert values(joined_df, "team", "player") == squads
