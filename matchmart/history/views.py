"""Point-in-time views of team history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import league
from matchmart.history.jobs import TEAM_HISTORY
from matchmart.league import COMPETITION
from matchmart.operators.groups import get_max_row_per_key
from matchmart.operators.intervals import as_of_join
from matchmart.operators.lookups import lookup
from matchmart.reports.matches import result_count_exprs
from matchmart.tables import TEAM

MONTHS_PER_SEASON = 12


def join_versions_as_of_match_date(
    matches: DataFrame, versions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each team's key and ``columns`` as of the match date, as ``home_*`` and ``away_*``."""
    join_keys_by_prefix = {
        f"{venue}_": league.team_join_keys(venue) for venue in league.VENUES
    }
    return as_of_join(
        matches, "match_date", versions, TEAM_HISTORY, join_keys_by_prefix, columns
    )


def month_end_snapshots(
    versions: DataFrame, competitions: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return each team's effective version at every month end in its season."""
    month_ends = league.competition_seasons(competitions, seasons).selectExpr(
        *COMPETITION,
        f"""transform(sequence(0, {MONTHS_PER_SEASON - 1}),
                      n -> last_day(add_months(start_date, n))) AS month_ends""",
    )
    effective_versions = (
        lookup(versions, month_ends, COMPETITION)
        .withColumn("month_end", F.explode("month_ends"))
        .filter("month_end BETWEEN valid_from AND valid_to")
        .select(*TEAM, "month_end", "team_key", *TEAM_HISTORY.tracked)
    )
    return get_max_row_per_key(effective_versions, [*TEAM, "month_end"], ["team_key"])


def results_by_table_gap(matches: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate match results by league position gap (away minus home) as of the match date."""
    matches_with_gap = join_versions_as_of_match_date(
        matches, versions, ["pos"]
    ).withColumn("place_gap", F.expr("bigint(away_pos) - home_pos"))
    # Filter on the count: a predicate on place_gap would be pushed down and evaluate each as-of
    # lookup twice.
    counts_df = matches_with_gap.groupBy("place_gap").agg(
        *result_count_exprs(), F.count("place_gap").alias("placed")
    )
    win_rates_df = counts_df.withColumn("home_win_rate", F.expr("home_wins / matches"))
    return win_rates_df.filter("placed > 0").drop("placed")
