"""Run the daily load as a stream over newly landed CSV lines."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import league, tables
from matchmart.league import COMPETITION
from matchmart.operators.checks import union_all
from matchmart.operators.lookups import lookup
from matchmart.operators.sizing import small_splits
from matchmart.plans import dimensions, drops, runlog
from matchmart.plans.daily import Clock, breakdowns_logged
from matchmart.plans.drops import ParsedDrops
from matchmart.sources.scratch import cached
from matchmart.sources.warehouse import Load, Snapshot, Warehouse
from matchmart.streaming.runner import process_available_batches
from matchmart.tables import DROP


def load_landed_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    competitions: DataFrame,
    seasons: DataFrame,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    clock: Clock = datetime.now,
) -> None:
    """Publish each competition's latest valid drop from all lines received so far.

    A drop may span several batches, so parsed lines are retained and the whole drop is
    revalidated whenever more of it arrives. The new outcome replaces the logged one.
    For a stream from ``Landing.stream``, pass that landing's ``number_lines`` as ``prepare``.
    If the stream fails, the error is logged, an alert is issued, and the error is re-raised.
    """

    def apply_batch(load: Load, batch: DataFrame) -> None:
        started_at = clock()
        affected_drops = drops.stage(load, prepare(batch), keep=True).drops()
        _revalidate_and_load_drops(
            load, affected_drops, competitions, seasons, started_at, clock
        )

    with breakdowns_logged(warehouse, clock), small_splits(warehouse.spark):
        process_available_batches(lines, warehouse, "daily_load", apply_batch)


def retry_failed_drops(
    warehouse: Warehouse,
    competitions: DataFrame,
    seasons: DataFrame,
    clock: Clock = datetime.now,
) -> None:
    """Load corrected reference data and use it to retry the drops that the stream rejected."""
    with breakdowns_logged(warehouse, clock), warehouse.load() as load:
        failed_drops = (
            load.read(tables.RUN_LOG).filter(~runlog.succeeded()).select(*DROP).dropna()
        )
        with small_splits(warehouse.spark):
            _revalidate_and_load_drops(
                load, failed_drops, competitions, seasons, clock(), clock
            )


def get_drop_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each logged drop's status, season, notification, and quarantine and fact counts."""
    log = snapshot.read(tables.RUN_LOG).dropna(subset=DROP)
    competition_seasons = league.competition_seasons(
        *dimensions.read_reference_data(snapshot)
    )
    outcomes = lookup(
        log,
        competition_seasons.select(*COMPETITION, "season_name"),
        COMPETITION,
        "left",
    )
    notifications = snapshot.read(tables.OUTBOX).select("load_id", "subject")
    outcomes = lookup(outcomes, notifications, ["load_id"], "left")
    counts = {
        "quarantined": snapshot.read(tables.REJECTED_LINES).groupBy(*DROP).count()
    }
    for name, fact in zip(("match_facts", "player_facts"), tables.FACTS, strict=True):
        fact_counts = snapshot.read(fact).groupBy(*COMPETITION).count()
        counts[name] = lookup(fact_counts, runlog.published_drops(log), COMPETITION)
    for name, drop_counts in counts.items():
        outcomes = lookup(
            outcomes, drop_counts.withColumnRenamed("count", name), DROP, "left"
        )
    count_exprs = (f"coalesce({name}, 0) AS {name}" for name in counts)
    return outcomes.selectExpr(
        *DROP, "load_status", "season_name", "subject", *count_exprs
    )


def get_publication_status(snapshot: Snapshot) -> DataFrame:
    """Return each competition's drop and failure counts, published drop date, and data totals."""
    logged_drops = snapshot.read(tables.RUN_LOG).dropna(subset=DROP)
    metrics = union_all(
        [
            logged_drops.select(
                *COMPETITION,
                F.lit(1).alias("drops"),
                (~runlog.succeeded()).cast("int").alias("failed_drops"),
                F.when(runlog.succeeded(), F.col("drop_date")).alias("published_date"),
            ),
            snapshot.read(tables.SOURCE_STANDINGS).selectExpr(
                *COMPETITION, "1 AS teams"
            ),
            snapshot.read(tables.FACT_MATCH_RESULTS).selectExpr(
                *COMPETITION, "1 AS matches", "home_goals + away_goals AS match_goals"
            ),
            snapshot.read(tables.FACT_PLAYER_SEASON).selectExpr(
                *COMPETITION, "1 AS player_rows", "goals AS player_goals"
            ),
        ]
    )

    def build_sum_exprs(*names: str) -> list:
        return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]

    return metrics.groupBy(*COMPETITION).agg(
        *build_sum_exprs("drops", "failed_drops"),
        F.max("published_date").alias("published_date"),
        *build_sum_exprs(
            "teams", "matches", "player_rows", "match_goals", "player_goals"
        ),
    )


def _revalidate_and_load_drops(
    load: Load,
    affected_drops: DataFrame,
    competitions: DataFrame,
    seasons: DataFrame,
    started_at: datetime,
    clock: Clock,
) -> None:
    """Revalidate the affected drops using all their retained lines, and load any changes."""
    with cached(affected_drops) as affected_drops:
        lines = ParsedDrops.kept(load, affected_drops).only(affected_drops)
        drops.validate(load, lines, competitions, seasons, revise=True)
    selected_drops = ParsedDrops.kept(load, load.read(drops.CHOSEN_DROPS))
    drops.load_dimensions(load, selected_drops, started_at.date())
    drops.load_facts(load)
    drops.conclude(load, started_at, clock(), revise=True)
