"""Elo ratings, updated once per match day.

Days must be processed in order, but only among teams connected by matches. A normal-sized
competition is replayed within one task. An oversized one is first split into playing groups, and
only a group that is still too large is replayed across the cluster, with one pass per match day.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart import league
from matchmart.league import COMPETITION
from matchmart.models import schedule
from matchmart.models.schedule import GROUP_KEY, team_graph, team_table
from matchmart.operators.batches import map_group_batches
from matchmart.operators.lookups import lookup
from matchmart.sources.scratch import IterationCheckpointer, materialize
from matchmart.tables import FIXTURE, TEAM

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# A rating advantage of this many points makes a win ten times as likely as a loss.
ELO_SCALE = 400.0

_SCHEMA = "competition_id bigint, team string, matches bigint, rating double"

Values = np.ndarray | Column


def elo_ratings(matches: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Compute each team's rating after its last dated match, applying same-day updates together."""
    results = matches.filter("match_date IS NOT NULL").selectExpr(
        *FIXTURE,
        "1L AS matches",
        "(sign(home_goals - away_goals) + 1) / 2 AS home_score",
    )
    return schedule.fit_each_competition(
        results, FIXTURE, hot_keys, _fit_in_tasks, _fit_by_playing_group
    )


def _home_rating_delta(
    home_rating: Values, away_rating: Values, matches: Values, score: Values
) -> Values:
    expected = 1 / (1 + 10 ** ((away_rating - home_rating) / ELO_SCALE))
    return K_FACTOR * (score - matches * expected)


def _replay_matches(results: pa.Table) -> pa.Table:
    graph = team_graph(results)
    matches = results["matches"].to_numpy()
    scores = results["home_score"].to_numpy()
    days = results["match_date"].cast(pa.int32()).to_numpy()
    sort_order = np.argsort(days, kind="stable")
    rating = np.full(graph.size, INITIAL_RATING)
    for day_rows in np.split(sort_order, np.flatnonzero(np.diff(days[sort_order])) + 1):
        home = graph.first[day_rows]
        away = graph.second[day_rows]
        with np.errstate(over="ignore"):
            delta = _home_rating_delta(
                rating[home], rating[away], matches[day_rows], scores[day_rows]
            )
        np.add.at(rating, home, delta)
        np.subtract.at(rating, away, delta)
    match_counts = graph.per_node(matches, matches).astype(np.int64)
    return team_table(graph, matches=match_counts, rating=rating)


def _fit_in_tasks(results: DataFrame, each: Sequence[str] = COMPETITION) -> DataFrame:
    return map_group_batches(results, each, _replay_matches, _SCHEMA)


def _fit_by_playing_group(results: DataFrame) -> DataFrame:
    return schedule.fit_each_playing_group(
        results, partial(_fit_in_tasks, each=GROUP_KEY), _on_cluster
    )


def _on_cluster(results: DataFrame) -> DataFrame:
    """Compute ratings across the cluster, processing every group's nth match day in pass n."""
    teams, results = schedule.assign_team_ids(results)
    day_key = [*GROUP_KEY, "match_date"]
    day_rank = F.row_number().over(Window.partitionBy(*GROUP_KEY).orderBy("match_date"))
    days = materialize(
        results.select(*day_key).distinct().withColumn("day_no", day_rank)
    )
    # Sort by day so that each pass can skip the files of all other days.
    results = materialize(
        lookup(results, days, day_key).orderBy("day_no", "home_id", "away_id")
    )
    ratings = teams.select("id", F.lit(INITIAL_RATING).alias("rating"))
    delta = _home_rating_delta(
        *map(F.col, ("home_rating", "away_rating", "matches", "home_score"))
    )
    checkpointer = IterationCheckpointer(results.sparkSession)
    for day_no in range(1, days.agg(F.max("day_no")).first()[0] + 1):
        day_results = results.filter(F.col("day_no") == day_no)
        for venue in league.VENUES:
            day_results = lookup(
                day_results, ratings, {f"{venue}_id": "id"}, prefix=f"{venue}_"
            )
        changes = day_results.withColumn("gain", delta).selectExpr(
            "stack(2, home_id, gain, away_id, -gain) AS (id, rating)"
        )
        ratings = checkpointer.advance(
            ratings.union(changes).groupBy("id").agg(F.sum("rating").alias("rating"))
        )
    return lookup(teams, ratings, ["id"]).select(*TEAM, "matches", "rating")
