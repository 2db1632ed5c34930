"""The match graph that team ratings are computed on, and its connected components."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import league
from matchmart.league import COMPETITION
from matchmart.operators.batches import BATCH_ROWS, Graph, number_nodes
from matchmart.operators.components import connected_components
from matchmart.operators.groups import apply_by_group_size, find_hot_keys
from matchmart.operators.keys import unique_keys
from matchmart.operators.lookups import lookup
from matchmart.session import max_group_rows
from matchmart.sources.scratch import materialize
from matchmart.tables import TEAM

PAIRING_KEY = ("competition_id", "home_team", "away_team")
GROUP_KEY = (*COMPETITION, "group_name")

FitFunction = Callable[[DataFrame], DataFrame]


def large_competitions(results: DataFrame) -> DataFrame | None:
    """Return competitions that exceed one task batch and are therefore fitted by playing group."""
    return find_hot_keys(
        results, COMPETITION, min(BATCH_ROWS, max_group_rows(results.sparkSession))
    )


def fit_each_competition(
    results: DataFrame,
    grain: Sequence[str],
    hot_keys: DataFrame | None,
    fit_local: FitFunction,
    fit_distributed: FitFunction,
) -> DataFrame:
    """Fit ordinary competitions within tasks, and those too large for that across the cluster.

    Besides the ``grain`` columns, ``results`` holds only sums. Rows of a ``hot`` competition are
    merged first, since repeated reports of a few fixtures may be all that made it large.
    """

    def fit_hot_competitions(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.drop(*grain).columns)
        aggregated = materialize(df.groupBy(*grain).agg(*sums))
        return apply_by_group_size(
            aggregated, large_competitions(aggregated), fit_local, fit_distributed
        )

    return apply_by_group_size(
        results.filter("home_team <> away_team"),
        hot_keys,
        fit_local,
        fit_hot_competitions,
    )


def with_playing_group(results: DataFrame) -> DataFrame:
    """Add ``group_name``, the component of both teams, to the results of large competitions."""
    groups = team_components(results, results.select(*COMPETITION).distinct())
    return materialize(lookup(results, groups, league.team_join_keys("home")))


def fit_each_playing_group(
    results: DataFrame, fit_local: FitFunction, fit_distributed: FitFunction
) -> DataFrame:
    """Fit large competitions by connected component, as most components fit in a single task."""
    grouped = with_playing_group(results)
    return apply_by_group_size(
        grouped, find_hot_keys(grouped, GROUP_KEY), fit_local, fit_distributed
    )


def team_graph(results: pa.Table) -> Graph:
    """Build a graph from a batch of results, with edges from home team to away team."""
    return number_nodes(results, *PAIRING_KEY)


def team_table(graph: Graph, **columns: object) -> pa.Table:
    """Return one row per team in the graph, with the given arrays as columns."""
    return pa.table({"competition_id": graph.scopes, "team": graph.names, **columns})


def assign_team_ids(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return teams with an ``id`` and ``matches`` count, and results with home and away ids."""
    appearances = results.selectExpr(
        *COMPETITION, "stack(2, home_team, away_team) AS team", "matches"
    )
    match_counts = appearances.groupBy(*TEAM).agg(F.sum("matches").alias("matches"))
    teams = materialize(unique_keys(match_counts, "id", TEAM))
    for venue in league.VENUES:
        join_keys = league.team_join_keys(venue)
        results = lookup(results, teams.drop("matches"), join_keys, prefix=f"{venue}_")
    return teams, materialize(results.drop("home_team", "away_team"))


def team_components(matches: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Label each team that has an opponent with ``group_name``, its component's smallest name."""
    edges = matches.selectExpr(*COMPETITION, "home_team AS a", "away_team AS b")
    return connected_components(edges, *COMPETITION, hot_keys).toDF(*TEAM, "group_name")


def playing_groups(
    matches: DataFrame, teams: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Return each team's component name and size. A team with no opponent forms its own group."""
    components = materialize(team_components(matches, hot_keys))
    with_sizes = lookup(components, components.groupBy(*GROUP_KEY).count(), GROUP_KEY)
    return lookup(teams, with_sizes, TEAM, "left").selectExpr(
        *TEAM,
        "coalesce(group_name, team) AS group_name",
        "coalesce(count, 1) AS group_size",
    )
