"""Reconciliation checks: sources against facts, and standings and player stats against results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import league
from matchmart.functions.dates import date_key
from matchmart.functions.scores import points
from matchmart.league import COMPETITION
from matchmart.operators.checks import union_with_labels, union_all
from matchmart.operators.keys import number_rows
from matchmart.operators.lookups import lookup
from matchmart.plans import facts
from matchmart.reports.teams import team_records
from matchmart.session import run_in_parallel
from matchmart.sources.delivered import SourceReader
from matchmart.sources.warehouse import Load
from matchmart.tables import STANDINGS_STATS, REJECTED_MATCHES, REJECTED_PLAYERS, TEAM

_COMPARED_COLUMNS = ("pld", "pts", "gf", "ga")


def reconcile_source_rows(load: Load, reader: SourceReader) -> DataFrame:
    """Write the source rows that the fact loads would reject and return row counts by outcome.

    This is a dry run of the fact loads: it applies their rules without requiring dimension tables.
    """
    seasons = league.competition_seasons(reader.competitions, reader.seasons).select(
        *COMPETITION, date_key(F.col("start_date")).alias("date_key")
    )
    teams = league.distinct_teams(reader.standings).withColumn("team_key", F.lit(0))
    is_rejected = F.col("outcome") != facts.LOADED
    matches = facts.resolve_matches(reader.match_results, teams, seasons)
    players = facts.resolve_players(
        number_rows(reader.player_stats, "player_id"), teams, seasons
    )
    run_in_parallel(
        load.spark,
        lambda: load.replace(
            REJECTED_PLAYERS, league.clean_players(players.filter(is_rejected))
        ),
        lambda: load.replace(REJECTED_MATCHES, matches.filter(is_rejected)),
    )
    return count_outcomes(
        {"match": reader.match_results, "player": reader.player_stats},
        {"match": load.read(REJECTED_MATCHES), "player": load.read(REJECTED_PLAYERS)},
    )


def count_outcomes(
    sources: Mapping[str, DataFrame], rejects: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows by competition, fact and outcome. Rows that were not rejected count as loaded."""
    source_df = union_with_labels(
        "fact", {fact: df.select(*COMPETITION) for fact, df in sources.items()}
    )
    rejected_df = union_with_labels(
        "fact",
        {fact: df.select(*COMPETITION, "outcome") for fact, df in rejects.items()},
    )
    count_deltas = union_all(
        [
            source_df.selectExpr("*", f"'{facts.LOADED}' AS outcome", "1 AS n"),
            rejected_df.selectExpr(
                "fact",
                *COMPETITION,
                f"stack(2, outcome, 1, '{facts.LOADED}', -1) AS (outcome, n)",
            ),
        ]
    )
    counts = count_deltas.groupBy(*COMPETITION, "fact", "outcome").agg(
        F.sum("n").alias("row_count")
    )
    return counts.filter("row_count > 0")


def reconcile_standings(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Return published minus derived stats per team, and check the published row's consistency."""
    published = league.latest_standings(standings).selectExpr(
        *TEAM, *(f"bigint({name}) AS {name}" for name in STANDINGS_STATS)
    )
    joined = lookup(published, team_records(matches), TEAM, "left", prefix="derived_")
    diffs = {
        f"{name}_gap": F.expr(f"{name} - coalesce(derived_{name}, 0)")
        for name in _COMPARED_COLUMNS
    }
    is_reconciled = F.expr(" AND ".join(f"{diff_col} <=> 0" for diff_col in diffs))
    is_consistent = F.expr("pld = w + d + l AND gd = gf - ga") & (
        F.col("pts") == points(F.col("w"), F.col("d"))
    )
    return joined.withColumns(diffs).select(
        *TEAM,
        *diffs,
        is_reconciled.alias("agrees"),
        is_consistent.eqNullSafe(True).alias("adds_up"),
    )


def reconcile_player_goals(
    standings: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Compare each team's goals in match results with the goals credited to its players.

    ``players`` may include unknown teams; they are filtered out after aggregation.
    """
    combined = union_all(
        [
            standings.filter("team IS NOT NULL").selectExpr(*TEAM, "1 AS listed"),
            league.match_sides(matches).selectExpr(*TEAM, "scored AS match_goals"),
            players.selectExpr(*TEAM, "1 AS player_rows", "goals AS player_goals"),
        ]
    )
    totals = combined.groupBy(*TEAM).agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in combined.drop(*TEAM).columns
        )
    )
    known_teams = totals.filter("listed > 0").drop("listed")
    return known_teams.withColumn("uncredited", F.expr("match_goals - player_goals"))
