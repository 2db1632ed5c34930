"""Build the full star schema from the source tables and query it."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import league
from matchmart.history import jobs as history
from matchmart.operators.checks import union_with_labels, union_all
from matchmart.operators.groups import aggregate_grouping_sets
from matchmart.operators.lookups import lookup
from matchmart.operators.sizing import is_large, small_splits
from matchmart.plans import dimensions, facts, integrity, source_tables, spelling
from matchmart.schema import Table
from matchmart.session import run_in_parallel
from matchmart.sources.warehouse import Load, Snapshot
from matchmart.tables import (
    DIM_DATE,
    DIM_LEAGUE,
    DIM_PLAYER,
    DIM_POSITION,
    DIM_TEAM,
    DIM_TEAM_HISTORY,
    FACT_MATCH_RESULTS,
    FACT_PLAYER_SEASON,
    PLAYER,
    STAR_TABLES,
    TEAM,
)


def first_load(
    load: Load,
    standings: DataFrame,
    match_results: DataFrame,
    player_stats: DataFrame,
    competitions: DataFrame,
    seasons: DataFrame,
    *,
    ignore_case: bool = False,
) -> None:
    """Store the typed sources, create and populate the seven tables, and validate all keys.

    With ``ignore_case``, names that differ only in case or trailing spaces map to one member, and
    the sources are stored with its canonical name. The setting persists for later drops and reloads.
    """
    for table in STAR_TABLES:
        load.create(table)
    sources = (standings, match_results, player_stats)
    if ignore_case:
        spelling.ignore_case_from_now(load)
    if spelling.ignores_case(load):
        sources = spelling.unify_names(*sources)
    counts = dimensions.count_players(load, sources[2])
    _populate_star_schema(
        load,
        sources[2],
        counts,
        lambda: source_tables.store_sources(load, *sources, squads=counts.teams),
        lambda: _rebuild_teams(load, sources[0], hashed=is_large(*sources)),
        lambda: dimensions.seed_seasons_and_leagues(load, competitions, seasons),
    )


def reload(
    load: Load,
    *sources: DataFrame,
    load_date: date | None = None,
    keep_history: bool = True,
    ignore_case: bool = False,
) -> None:
    """Rebuild the team, player and position dimensions and both fact tables.

    The season and league dimensions are unchanged. ``sources`` are new standings, results and
    players to store; if omitted, the stored sources are used. If the team dimension tracks
    history, the standings are applied as changes effective on ``load_date`` (default: today).
    With ``keep_history=False`` it is rebuilt without history instead.
    """
    if not (load.is_loaded(DIM_DATE) and load.is_loaded(DIM_LEAGUE)):
        raise ValueError(
            "the warehouse has had no first load, so there is nothing to reload"
        )
    if ignore_case:
        spelling.ignore_case_from_now(load)
    keep_history = keep_history and load.exists(DIM_TEAM_HISTORY)
    if spelling.ignores_case(load):
        source_standings, *other_sources = sources or source_tables.read_stored_sources(
            load
        )
        if keep_history:
            source_standings = spelling.teams_as_known(
                source_standings, facts.get_team_keys(load)
            )
        sources = spelling.unify_names(source_standings, *other_sources)
    standings, results, players = sources or source_tables.read_stored_sources(load)
    counts = dimensions.count_players(load, players)

    def load_team_dimension() -> None:
        if keep_history:
            history.update(
                load, standings, load_date or date.today(), history.REBUILD_RULES
            )
        else:
            _rebuild_teams(
                load, standings, hashed=is_large(standings, results, players)
            )

    def write_sources() -> None:
        if sources:
            source_tables.store_sources(load, *sources, squads=counts.teams)

    _populate_star_schema(load, players, counts, load_team_dimension, write_sources)


def matches(snapshot: Snapshot) -> DataFrame:
    """Return match facts joined to their team names, as input for the match reports."""
    df = snapshot.read(FACT_MATCH_RESULTS)
    teams = snapshot.read(DIM_TEAM).select("team_key", "team")
    for venue in league.VENUES:
        df = lookup(df, teams, {f"{venue}_team_key": "team_key"}, prefix=f"{venue}_")
    return df


def read_player_facts(snapshot: Snapshot, *, with_team: bool = False) -> DataFrame:
    """Return player facts with name, jersey and position, as input for the player rankings."""
    df = snapshot.read(FACT_PLAYER_SEASON)
    if with_team:
        # Join teams first: rows still ordered by team compress well in the player join's shuffle.
        df = lookup(
            df, snapshot.read(DIM_TEAM).select("team_key", "team"), ["team_key"]
        )
    return lookup(
        df, snapshot.read(DIM_PLAYER).select("player_key", *PLAYER), ["player_key"]
    )


def summarize_tables(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each of the seven tables, plus total goals for the fact tables."""
    goal_exprs = {
        FACT_MATCH_RESULTS: "coalesce(sum(home_goals + away_goals), 0)",
        FACT_PLAYER_SEASON: "coalesce(sum(goals), 0)",
    }
    summaries = {
        table.name: snapshot.read(table).selectExpr(
            "count(*) AS row_count", f"bigint({goal_exprs.get(table, 'NULL')}) AS goals"
        )
        for table in STAR_TABLES
    }
    return union_with_labels("table_name", summaries)


def count_facts_per_team(
    snapshot: Snapshot, player_totals: DataFrame | None = None
) -> DataFrame:
    """Return each team dimension row with the counts and goals of the facts that reference it.

    Pass ``player_totals`` (``player_rows`` and ``player_goals`` by team key) to avoid scanning
    the player fact table.
    """
    team_matches = snapshot.read(FACT_MATCH_RESULTS).selectExpr(
        """stack(2, home_team_key, 1, 0, home_goals, away_team_key, 0, 1, away_goals)
           AS (team_key, home_matches, away_matches, goals_for)"""
    )
    if player_totals is None:
        player_totals = snapshot.read(FACT_PLAYER_SEASON).selectExpr(
            "team_key", "1 AS player_rows", "goals AS player_goals"
        )
    team_facts = union_all([team_matches, player_totals])
    measures = team_facts.columns[1:]
    totals = team_facts.groupBy("team_key").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return lookup(snapshot.read(DIM_TEAM), totals, ["team_key"], "left").selectExpr(
        *TEAM, "pos", "pts", *(f"coalesce({name}, 0) AS {name}" for name in measures)
    )


def count_facts_per_member(snapshot: Snapshot) -> DataFrame:
    """Return each team, player and position ``name`` with the number of facts that reference it."""
    player_facts = snapshot.read(FACT_PLAYER_SEASON)
    row_count = F.count("*").alias("player_rows")
    by_team, by_position = aggregate_grouping_sets(
        player_facts,
        [["team_key"], ["position_key"]],
        row_count,
        F.sum("goals").alias("player_goals"),
    )
    # There are nearly as many players as fact rows, so these counts are not worth materializing.
    by_player = player_facts.groupBy("player_key").agg(row_count)

    def join_counts(dimension: Table, counts: DataFrame) -> DataFrame:
        # The join key is unique on both sides, so the join can reuse the counts' partitioning.
        return snapshot.read(dimension).join(counts, [dimension.surrogate_key], "left")

    members = {
        "team": count_facts_per_team(snapshot, by_team).withColumnRenamed(
            "team", "name"
        ),
        "player": join_counts(DIM_PLAYER, by_player).withColumnRenamed(
            "player", "name"
        ),
        "position": join_counts(DIM_POSITION, by_position).withColumnRenamed(
            "position_name", "name"
        ),
    }
    counts = (
        f"coalesce({c}, 0) AS {c}"
        for c in ("home_matches", "away_matches", "player_rows")
    )
    return union_with_labels("dimension", members).selectExpr(
        "dimension", "competition_id", "name", "jersey_no", "position_name", *counts
    )


def _rebuild_teams(load: Load, standings: DataFrame, hashed: bool) -> None:
    previous_teams = load.read(DIM_TEAM)
    dimensions.rebuild(
        load, DIM_TEAM, league.latest_standings(standings), hashed=hashed
    )
    facts.remap_streamed_team_keys(load, previous_teams)


def _populate_star_schema(
    load: Load,
    player_stats: DataFrame,
    counts: dimensions.PlayerCounts,
    *upstream_tasks: Callable[[], None],
) -> None:
    numbered_players, *_ = run_in_parallel(
        load.spark,
        lambda: dimensions.rebuild_players(load, player_stats, counts),
        *upstream_tasks,
    )
    with small_splits(load.spark):
        facts.load_facts(load, squads=counts.teams, numbered_players=numbered_players)
    integrity.require_sound(load)
