"""Player reports: top scorers, scoring rates, sale candidates, awards and squad profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.league import COMPETITION
from matchmart.operators.groups import (
    rank_distinct_values,
    enable_shuffle_reuse,
    top_n_per_group,
)
from matchmart.operators.lookups import lookup
from matchmart.operators.sizing import spread
from matchmart.tables import PLAYER, TEAM

MIN_APPEARANCES = 5

_POSITION_GROUP_KEYS = (*COMPETITION, "position_name")
_MEASURES = ("goals", "appearances")


def season_totals(players: DataFrame) -> DataFrame:
    """Sum each player's goals and appearances per competition, across all rows and teams."""
    sum_exprs = (F.sum(name).alias(name) for name in _MEASURES)
    keys = (*COMPETITION, *PLAYER)
    return (
        spread(players.select(*keys, *_MEASURES), keys).groupBy(*keys).agg(*sum_exprs)
    )


def get_eligible_players(
    players: DataFrame, min_appearances: int = MIN_APPEARANCES
) -> DataFrame:
    """Return season totals for players with enough appearances for a meaningful ``rate``."""
    totals = season_totals(players).filter(F.col("appearances") >= min_appearances)
    return totals.withColumn("rate", F.expr("try_divide(goals, appearances)"))


def top_scorers(players: DataFrame, limit: int = 10) -> DataFrame:
    """Return scorers ranked in the top ``limit`` of their competition or position, including ties.

    Ranking sorts each competition's distinct goal totals rather than its players. This keeps the
    sort small: a million distinct totals would require half a trillion goals. A player's position
    rank is never worse than their overall rank, so filtering on position rank is sufficient.
    """
    scorers = enable_shuffle_reuse(season_totals(players), _MEASURES).filter(
        "goals > 0"
    )
    goal_histogram = scorers.groupBy(*_POSITION_GROUP_KEYS, "goals").count()
    overall_ranks = rank_distinct_values(
        goal_histogram, COMPETITION, "goals", "overall_rank"
    )
    position_ranks = rank_distinct_values(
        goal_histogram, _POSITION_GROUP_KEYS, "goals", "position_rank"
    )
    top_position_ranks = position_ranks.filter(F.col("position_rank") <= limit)
    ranks = top_position_ranks.join(overall_ranks, [*COMPETITION, "goals"])
    ranked_scorers = lookup(
        scorers, ranks, [*_POSITION_GROUP_KEYS, "goals"], match_nulls=True
    )
    return ranked_scorers.select(*scorers.columns, "overall_rank", "position_rank")


def goals_per_appearance(
    players: DataFrame, limit: int = 10, min_appearances: int = MIN_APPEARANCES
) -> DataFrame:
    """Return the eligible players with the highest scoring rates in each competition."""
    order_by = [F.desc("rate"), *PLAYER]
    return top_n_per_group(
        get_eligible_players(players, min_appearances),
        COMPETITION,
        order_by,
        limit,
        "place",
    )


def sale_candidates(
    players: DataFrame, fraction: float = 0.5, min_appearances: int = MIN_APPEARANCES
) -> DataFrame:
    """Return eligible players scoring at less than ``fraction`` of their position's pooled rate.

    Positions with no goals produce no candidates.
    """
    eligible_players = get_eligible_players(players, min_appearances)
    position_rates = eligible_players.groupBy(*_POSITION_GROUP_KEYS).agg(
        F.expr("try_divide(sum(goals), sum(appearances)) AS position_rate")
    )
    is_below_threshold = F.col("rate") < F.col("position_rate") * fraction
    positive_rates = position_rates.filter("position_rate > 0")
    return lookup(
        eligible_players,
        positive_rates,
        _POSITION_GROUP_KEYS,
        where=is_below_threshold,
        match_nulls=True,
    )


def select_nominees(
    players: DataFrame, limit: int, min_appearances: int = MIN_APPEARANCES
) -> DataFrame:
    """Return each competition's top eligible players by goals, then rate, then appearances."""
    order_by = [F.desc("goals"), F.desc("rate"), F.desc("appearances"), *PLAYER]
    return top_n_per_group(
        get_eligible_players(players, min_appearances),
        COMPETITION,
        order_by,
        limit,
        "place",
    )


def player_of_season(
    players: DataFrame, min_appearances: int = MIN_APPEARANCES
) -> DataFrame:
    """Return each competition's top-ranked player from ``select_nominees``."""
    return select_nominees(players, 1, min_appearances).drop("place")


def squad_report(players: DataFrame) -> DataFrame:
    """Return each squad's size, totals and top scorer's share of goals.

    ``players`` must include all seven numeric stats.
    """
    stat_cols = ("goals", "penalties", "substitutions", "yellow_cards", "red_cards")
    sum_exprs = [F.sum(name).alias(name) for name in stat_cols]
    player_totals = players.groupBy(*TEAM, *PLAYER).agg(*sum_exprs)
    squads = player_totals.groupBy(*TEAM).agg(
        F.count("*").alias("squad_size"), *sum_exprs, F.max("goals").alias("top_goals")
    )
    return squads.withColumn(
        "top_share", F.expr("IF(goals > 0, top_goals / goals, NULL)")
    )
