"""Approximate aggregations using sketches, whose size is fixed regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart import league
from matchmart.functions.dates import seconds_between
from matchmart.league import COMPETITION
from matchmart.operators.lookups import lookup
from matchmart.plans.dimensions import select_named_players
from matchmart.reports.players import MIN_APPEARANCES
from matchmart.schema import Field, Table
from matchmart.tables import PLAYER

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000

PLAYER_SKETCHES = Table(
    "player_sketches",
    (
        Field("season_name", "string"),
        Field("country", "string"),
        Field("row_count", "bigint", required=True),
        Field("sketch", "binary", required=True),
    ),
)


def sketch_players(player_stats: DataFrame, competitions: DataFrame) -> DataFrame:
    """Build an HLL sketch of players per season and country. Later sketches can be appended."""
    player_hashes = select_named_players(player_stats).select(
        *COMPETITION, F.xxhash64(*PLAYER).alias("member")
    )
    grouped = lookup(player_hashes, competitions, COMPETITION).groupBy(
        "season_name", "country"
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("member", SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct players per season, per country and overall."""
    grain_expr = "stack(3, 'season', season_name, 'country', country, 'all', 'all') AS (grain, label)"
    return (
        sketches.selectExpr(grain_expr, "row_count", "sketch")
        .filter("label IS NOT NULL")
        .groupBy("grain", "label")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("members"),
        )
    )


def estimate_scoring_quantiles(
    player_stats: DataFrame, min_appearances: int = MIN_APPEARANCES
) -> DataFrame:
    """Estimate p50, p90 and p99 goals per appearance for each position, across all leagues."""
    with_position = league.clean_players(
        player_stats.filter("position_name IS NOT NULL")
    )
    eligible_players = with_position.filter(F.col("appearances") >= min_appearances)
    rate = F.try_divide("goals", "appearances")
    return _estimate_quantiles(eligible_players, ["position_name"], rate, (50, 90, 99))


def estimate_run_durations(log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 run duration in seconds, by month and status."""
    valid_runs = log.filter("load_end >= load_start").withColumn(
        "month_start", F.expr("trunc(date(load_start), 'month')")
    )
    duration = seconds_between(F.col("load_start"), F.col("load_end"))
    return _estimate_quantiles(
        valid_runs, ["month_start", "load_status"], duration, (50, 95, 99)
    )


def _estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, percentiles: Sequence[int]
) -> DataFrame:
    quantiles = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    grouped = df.groupBy(*keys).agg(
        F.count("*").alias("n"), quantiles.alias("quantiles")
    )
    percentile_exprs = (
        f"quantiles[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    )
    return grouped.selectExpr(*keys, "n", *percentile_exprs)
