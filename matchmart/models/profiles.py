"""Cluster players from all leagues into profiles by goal, card and substitution rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart import league
from matchmart.operators.lookups import lookup
from matchmart.sources.scratch import materialize
from matchmart.tables import TEAM

NUM_PROFILES = 5
MIN_GAMES = 10

# Maximum centroid movement at convergence, relative to the largest standard deviation of any rate.
_CONVERGENCE_TOLERANCE = 0.005
_RATES = {
    "goal_rate": "goals",
    "card_rate": "yellow_cards",
    "sub_rate": "substitutions",
}


def player_rates(player_stats: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute goals, yellow cards and substitutions per game by player and team, clipped to 0-1."""
    players = league.clean_players(
        player_stats.filter("team IS NOT NULL AND player IS NOT NULL")
    )
    totals = players.groupBy(*TEAM, "player").agg(
        F.expr("sum(appearances) + sum(substitutions) AS games"),
        *(F.sum(name).alias(name) for name in _RATES.values()),
    )
    rates = (
        f"greatest(0, least(1, {total} / games)) AS {rate}"
        for rate, total in _RATES.items()
    )
    return totals.filter(F.col("games") >= min_games).selectExpr(
        *TEAM, "player", "games", *rates
    )


def assign_profiles(rates: DataFrame, num_profiles: int = NUM_PROFILES) -> DataFrame:
    """Add the ``profile`` whose k-means centroid is nearest to the player's rates.

    The model is fitted on distinct rate vectors weighted by player count, which is equivalent to
    fitting on all rows. With at most ``num_profiles`` distinct vectors, each gets its own profile.
    """
    features = array_to_vector(F.array(*_RATES)).alias("features")
    # Sort so that the seeded initialization, and therefore the profiles, are reproducible.
    distinct_rates = materialize(rates.groupBy(*_RATES).count().orderBy(*_RATES))
    if distinct_rates.count() <= num_profiles:
        profile_id = F.row_number().over(Window.orderBy(*_RATES)) - 1
        return lookup(
            rates,
            distinct_rates.select(*_RATES, profile_id.alias("profile")),
            list(_RATES),
        )
    estimator = KMeans(
        k=num_profiles,
        weightCol="count",
        predictionCol="profile",
        initSteps=num_profiles,
        maxIter=100,
        tol=_CONVERGENCE_TOLERANCE
        * max(distinct_rates.select(*map(F.stddev_pop, _RATES)).first()),
        seed=1,
    )
    model = estimator.fit(distinct_rates.select(features, "count"))
    return model.transform(rates.select("*", features)).drop("features")
