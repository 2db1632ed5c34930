"""Ratings from wins and losses, adjusted for opponent strength (Colley, 2002).

Every team's rating equals ``(1 + (wins - losses) / 2 + S) / (2 + matches)``, where ``S`` is the sum
of its opponents' ratings. This gives one sparse linear system per connected component of the match
graph. Each is solved within one task, or with the distributed solver if it is too large.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.league import COMPETITION
from matchmart.models import schedule
from matchmart.models.schedule import GROUP_KEY, PAIRING_KEY, team_graph, team_table
from matchmart.operators.batches import map_group_batches
from matchmart.operators.linear import solve_in_task, solve_distributed
from matchmart.operators.lookups import lookup
from matchmart.sources.scratch import materialize
from matchmart.tables import TEAM

# Every rating is within half this tolerance of the exact solution.
TOLERANCE = 1e-11

_SCHEMA = "competition_id bigint, team string, matches bigint, wins bigint, losses bigint, rating double"


def opponent_adjusted_ratings(
    matches: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Compute each team's rating and ``schedule_strength``, the mean rating of its opponents."""
    results = matches.selectExpr(
        *PAIRING_KEY,
        "1L AS matches",
        "bigint(home_goals > away_goals) AS home_wins",
        "bigint(home_goals < away_goals) AS away_wins",
    )
    ratings = schedule.fit_each_competition(
        results, PAIRING_KEY, hot_keys, _fit_in_tasks, _fit_by_playing_group
    )
    opponent_rating_sum = F.expr("rating * (2 + matches) - 1 - (wins - losses) / 2")
    return ratings.withColumn(
        "schedule_strength", opponent_rating_sum / F.col("matches")
    )


def _solve(results: pa.Table) -> pa.Table:
    graph = team_graph(results)
    pair_matches, home_wins, away_wins = (
        results[name].to_numpy() for name in ("matches", "home_wins", "away_wins")
    )
    matches = graph.per_node(pair_matches, pair_matches).astype(np.int64)
    wins = graph.per_node(home_wins, away_wins).astype(np.int64)
    losses = graph.per_node(away_wins, home_wins).astype(np.int64)

    def matvec(rating: np.ndarray) -> np.ndarray:
        weighted_diff = pair_matches * (rating[graph.first] - rating[graph.second])
        return 2 * rating + graph.per_node(weighted_diff, -weighted_diff)

    rating = solve_in_task(matvec, 2 + matches, 1 + (wins - losses) / 2, TOLERANCE)
    return team_table(graph, matches=matches, wins=wins, losses=losses, rating=rating)


def _fit_in_tasks(results: DataFrame, each: Sequence[str] = COMPETITION) -> DataFrame:
    return map_group_batches(results, each, _solve, _SCHEMA)


def _fit_by_playing_group(results: DataFrame) -> DataFrame:
    return schedule.fit_each_playing_group(
        results, partial(_fit_in_tasks, each=GROUP_KEY), _on_cluster
    )


def _on_cluster(results: DataFrame) -> DataFrame:
    teams, results = schedule.assign_team_ids(results)
    sides = results.selectExpr(
        """stack(2, home_id, away_id, home_wins, away_wins, away_id, home_id, away_wins, home_wins)
           AS (id, opponent_id, wins, losses)""",
        "matches",
    )
    totals = sides.groupBy("id").agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
    )
    team_stats = materialize(lookup(teams, totals, ["id"]))
    matrix = sides.selectExpr("id AS i", "opponent_id AS j", "-matches AS value").union(
        team_stats.selectExpr("id", "id", "2 + matches")
    )
    targets = team_stats.selectExpr("id AS i", "1 + (wins - losses) / 2 AS target")
    ratings = lookup(
        team_stats, solve_distributed(matrix, targets, TOLERANCE), {"id": "i"}
    )
    return ratings.selectExpr(*TEAM, "matches", "wins", "losses", "solution AS rating")
