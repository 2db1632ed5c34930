"""Checks for unmatched, misspelled and ambiguous team and player names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import league
from matchmart.functions.text import case_insensitive_key
from matchmart.league import COMPETITION
from matchmart.operators.checks import find_orphan_keys
from matchmart.operators.fuzzy import find_fuzzy_matches
from matchmart.operators.lookups import lookup
from matchmart.session import run_in_parallel
from matchmart.sources.scratch import materialize
from matchmart.tables import PLAYER, TEAM


def orphan_teams(
    match_results: DataFrame, player_stats: DataFrame, standings: DataFrame
) -> DataFrame:
    """Return the home, away and player team names missing from their competition's standings."""
    return find_orphan_keys(
        league.team_mentions(match_results, player_stats), standings, TEAM
    )


def resolve_ignoring_case(match_results: DataFrame, standings: DataFrame) -> DataFrame:
    """Resolve each result's team names against the standings, ignoring case and trailing spaces.

    An exact match takes precedence, then the normalized match that sorts first. Each distinct name
    is resolved once, so the results need only one join each for the home and away team.
    """
    name_key = case_insensitive_key(F.col("team")).alias("alike")
    teams = league.distinct_teams(standings)
    fallbacks = teams.groupBy(*COMPETITION, name_key).agg(
        F.min("team").alias("first_alike")
    )
    team_refs = match_results.selectExpr(
        *COMPETITION, "stack(2, home_team, away_team) AS team"
    )
    names = lookup(
        team_refs.distinct().select("*", name_key), fallbacks, [*COMPETITION, "alike"]
    )
    names = lookup(names, teams.withColumn("exact", F.col("team")), TEAM, "left")
    name_mapping = materialize(
        names.selectExpr(*TEAM, "coalesce(exact, first_alike) AS resolved")
    )
    for venue in league.VENUES:
        join_keys = league.team_join_keys(venue)
        match_results = lookup(
            match_results, name_mapping, join_keys, "left", prefix=f"{venue}_"
        )
    return match_results.selectExpr(
        "match_id",
        *COMPETITION,
        "home_resolved",
        "away_resolved",
        """home_resolved IS NOT NULL AND away_resolved IS NOT NULL
           AND (home_resolved <> home_team OR away_resolved <> away_team) AS recovered""",
    )


def suggest_teams(orphans: DataFrame, standings: DataFrame) -> DataFrame:
    """Suggest the closest standings name within edit distance 2, if any, per distinct orphan name.

    Names are trimmed and lowercased before comparison. Ties are broken by name in ascending order.
    """
    normalized_name = F.lower(F.trim("team"))
    grouped = league.distinct_teams(standings).groupBy(
        *COMPETITION, normalized_name.alias("candidate")
    )
    names, candidates = run_in_parallel(
        standings.sparkSession,
        lambda: materialize(
            league.distinct_teams(orphans).withColumn("text", normalized_name)
        ),
        lambda: materialize(grouped.agg(F.min("team").alias("suggestion"))),
    )
    fuzzy_matches = find_fuzzy_matches(
        names.select(*COMPETITION, "text").distinct(),
        candidates.drop("suggestion"),
        COMPETITION,
    )
    best_matches = (
        lookup(fuzzy_matches, candidates, [*COMPETITION, "candidate"])
        .groupBy(*COMPETITION, "text")
        .agg(F.expr("min(struct(edits, suggestion)) AS best"))
    )
    suggestions = lookup(names, best_matches, [*COMPETITION, "text"], "left")
    return suggestions.select(*TEAM, "best.suggestion", "best.edits")


def measure_player_lookup_fanout(player_stats: DataFrame) -> DataFrame:
    """Measure the join fan-out for each name and jersey that matches multiple dimension members.

    The join cardinality is computed from counts, without running the join.
    """
    players = league.clean_players(player_stats.filter("player IS NOT NULL"))
    members = players.groupBy(*PLAYER).agg(
        F.expr("count(*) AS n"), F.expr("sum(goals) AS goals")
    )
    fanout = members.groupBy("player", "jersey_no").agg(
        F.expr("count(*) AS members"),
        F.expr("sum(n) AS source_rows"),
        F.expr("count(*) * sum(n) AS paired_rows"),
        F.expr("(count(*) - 1) * sum(goals) AS extra_goals"),
    )
    return fanout.filter("members > 1")
