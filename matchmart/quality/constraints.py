"""Key and column constraints on the input tables, validated before a load is published."""

from pyspark.sql import DataFrame

from matchmart import league, tables
from matchmart.operators import checks
from matchmart.sources.delivered import SourceReader

PRIMARY_KEYS = {
    "standings_team": (tables.STANDINGS, tables.STANDINGS.natural_key),
    "match_id": (tables.MATCH_RESULTS, ("match_id",)),
    "match_fixture": (tables.MATCH_RESULTS, tables.MATCH_RESULTS.natural_key),
    "player_at_team": (tables.PLAYER_STATS, tables.PLAYER_STATS.natural_key),
    "version_key": (tables.TEAM_VERSIONS, ("team_key",)),
    "version_start": (tables.TEAM_VERSIONS, tables.TEAM_VERSIONS.natural_key),
    "competition_id": (tables.COMPETITIONS, tables.COMPETITIONS.natural_key),
    "load_id": (tables.LOAD_LOG, ("load_id",)),
}

_TEAM_JOIN_KEYS = {name: name for name in tables.TEAM}
_COMPETITION_JOIN_KEYS = {"competition_id": "competition_id"}

# Each value is (child table, parent table, mapping of child columns to parent columns).
FOREIGN_KEYS = {
    "home_team": (
        tables.MATCH_RESULTS,
        tables.STANDINGS,
        league.team_join_keys("home"),
    ),
    "away_team": (
        tables.MATCH_RESULTS,
        tables.STANDINGS,
        league.team_join_keys("away"),
    ),
    "player_team": (tables.PLAYER_STATS, tables.STANDINGS, _TEAM_JOIN_KEYS),
    "version_team": (tables.TEAM_VERSIONS, tables.STANDINGS, _TEAM_JOIN_KEYS),
    "match_competition": (
        tables.MATCH_RESULTS,
        tables.COMPETITIONS,
        _COMPETITION_JOIN_KEYS,
    ),
    "player_competition": (
        tables.PLAYER_STATS,
        tables.COMPETITIONS,
        _COMPETITION_JOIN_KEYS,
    ),
    "competition_season": (
        tables.COMPETITIONS,
        tables.SEASONS,
        {"season_name": "season_name"},
    ),
}


def validate_primary_keys(reader: SourceReader) -> DataFrame:
    results = {
        name: checks.check_primary_key(reader.read(table), key)
        for name, (table, key) in PRIMARY_KEYS.items()
    }
    return checks.union_with_labels("check_name", results)


def validate_foreign_keys(reader: SourceReader) -> DataFrame:
    inputs = {table for *table_pair, _ in FOREIGN_KEYS.values() for table in table_pair}
    foreign_keys = {
        name: checks.ForeignKey(child.name, parent.name, join_keys)
        for name, (child, parent, join_keys) in FOREIGN_KEYS.items()
    }
    return checks.check_foreign_keys(
        {table.name: reader.read(table) for table in inputs}, foreign_keys
    )


def validate_column_rules(reader: SourceReader) -> DataFrame:
    """Report values that violate the column constraints of the typed source tables.

    Id columns are checked by ``validate_primary_keys`` instead.
    """
    sources = {
        "standings": (reader.standings, tables.SOURCE_STANDINGS),
        "match_results": (reader.match_results, tables.SOURCE_MATCHES),
        "player_stats": (
            league.clean_players(reader.player_stats),
            tables.SOURCE_PLAYERS,
        ),
    }
    results = {
        name: checks.check_columns(
            df, (f for f in table.fields if not f.name.endswith("_id"))
        )
        for name, (df, table) in sources.items()
    }
    return checks.union_with_labels("table_name", results)
