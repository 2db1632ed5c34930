"""Stream result reports into the match fact table, live standings, and weekly goal totals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import league, tables
from matchmart.functions.dates import week_start
from matchmart.league import COMPETITION
from matchmart.operators.checks import require_no_violations, union_all
from matchmart.operators.groups import get_max_row_per_key
from matchmart.operators.lookups import lookup
from matchmart.plans import dimensions, facts, integrity
from matchmart.reports.teams import team_records
from matchmart.schema import Field, Table
from matchmart.sources.scratch import cached
from matchmart.sources.warehouse import Load, Snapshot, Warehouse
from matchmart.streaming.runner import process_available_batches
from matchmart.tables import FACT_TEAM_MATCHES, FIXTURE, REJECTED_TEAM_MATCHES, TEAM

LATE_AFTER_DAYS = 7

_LIVE_STAT_COLUMNS = ("pld", "w", "d", "l", "gf", "ga", "pts")

# The latest report for each fixture, and the score it superseded, if any.
LIVE_FIXTURES = tables.competition_table(
    "live_fixtures",
    (
        *(field for field in tables.MATCH_RESULTS.fields if field != tables.SCORE),
        *tables.GOAL_FIELDS,
        Field("former_home_goals", "int"),
        Field("former_away_goals", "int"),
    ),
    natural_key=FIXTURE,
)
LIVE_TABLE = tables.competition_table(
    "live_table",
    (
        tables.COMPETITION_ID,
        tables.team_field("team"),
        *tables.count_fields(*_LIVE_STAT_COLUMNS),
    ),
    natural_key=TEAM,
)
WEEKLY_GOALS = tables.competition_table(
    "weekly_goals",
    (
        tables.COMPETITION_ID,
        Field("week_start", "date", required=True),
        *tables.count_fields("matches", "goals", "late_reports"),
    ),
    natural_key=(*COMPETITION, "week_start"),
)


def append_match_facts(
    warehouse: Warehouse, reports: DataFrame, standings: DataFrame
) -> None:
    """Append each report to the fact table with its team keys, or to the rejects with a reason.

    Teams missing from the dimension are added from the standings first; existing keys are kept.
    """
    with warehouse.load() as load:
        if not load.exists(tables.DIM_TEAM_HISTORY):
            dimensions.extend(load, tables.DIM_TEAM, league.latest_standings(standings))

    def apply_batch(load: Load, batch: DataFrame) -> None:
        affected_keys = batch.select(*COMPETITION).distinct()
        resolved = facts.resolve_matches(
            batch, facts.get_team_keys(load, affected_keys)
        )
        accepted, rejected = facts.split_by_outcome(
            load, resolved, FACT_TEAM_MATCHES, REJECTED_TEAM_MATCHES
        )
        load.append(REJECTED_TEAM_MATCHES, rejected)
        tables_to_check = {
            FACT_TEAM_MATCHES: load.append(FACT_TEAM_MATCHES, accepted),
            tables.DIM_TEAM: load.matching(tables.DIM_TEAM, affected_keys),
        }
        require_no_violations(integrity.measure_keys(tables_to_check))

    process_available_batches(reports, warehouse, "match_facts", apply_batch)


def match_fact_totals(snapshot: Snapshot) -> DataFrame:
    """Return each competition's loaded and rejected report counts and loaded goal totals."""
    rejected = snapshot.read(REJECTED_TEAM_MATCHES).select(*COMPETITION, "outcome")
    return (
        union_all([snapshot.read(FACT_TEAM_MATCHES), rejected])
        .groupBy(*COMPETITION)
        .agg(
            F.expr("count_if(outcome IS NULL) AS loaded"),
            F.expr("count(outcome) AS rejected"),
            F.expr("coalesce(sum(home_goals), 0) AS home_goals"),
            F.expr("coalesce(sum(away_goals), 0) AS away_goals"),
        )
    )


def update_live_table(warehouse: Warehouse, reports: DataFrame) -> None:
    """Update the live standings, counting only the most recently received report per fixture."""
    valid_reports = league.scored_results(reports.dropna(subset=FIXTURE)).drop("score")
    process_available_batches(valid_reports, warehouse, "live_table", _apply_reports)


def update_weekly_goals(warehouse: Warehouse, reports: DataFrame) -> None:
    """Update match and goal totals per playing week, counting late reports separately.

    Lateness is measured from the match date, so it does not depend on which other reports have
    arrived. Each batch increments the stored totals of the affected weeks.
    """
    dated_reports = league.scored_results(reports.filter("match_date IS NOT NULL"))
    is_late = F.expr(f"datediff(date(received_at), match_date) > {LATE_AFTER_DAYS}")
    deltas = dated_reports.select(
        *COMPETITION,
        week_start(F.col("match_date")).alias("week_start"),
        F.when(~is_late, 1).otherwise(0).alias("matches"),
        F.when(is_late, 0).otherwise(F.expr("home_goals + away_goals")).alias("goals"),
        F.when(is_late, 1).otherwise(0).alias("late_reports"),
    )
    process_available_batches(
        deltas,
        warehouse,
        "weekly_goals",
        partial(_increment_totals, table=WEEKLY_GOALS),
    )


def _increment_totals(load: Load, deltas: DataFrame, table: Table) -> None:
    """Add ``deltas`` to the stored totals with the same natural key."""
    key_cols = table.natural_key
    sum_exprs = [
        F.sum(name).alias(name) for name in table.columns if name not in key_cols
    ]
    with cached(deltas.groupBy(*key_cols).agg(*sum_exprs)) as batch_totals:
        totals = batch_totals.unionByName(
            load.matching(table, batch_totals.select(*key_cols))
        )
        load.replace(
            table,
            totals.groupBy(*key_cols).agg(*sum_exprs),
            within=batch_totals.select(*key_cols),
        )


def _apply_reports(load: Load, reports: DataFrame) -> None:
    """Update the standings incrementally: add each new score and retract the one it supersedes."""
    latest = get_max_row_per_key(reports, FIXTURE, ["received_at", "match_id"])
    existing = load.matching(LIVE_FIXTURES, latest.select(*FIXTURE)).select(
        *latest.columns
    )
    is_newer = """former_match_id IS NULL OR received_at > former_received_at
               OR (received_at = former_received_at AND match_id > former_match_id)"""
    joined = lookup(latest, existing, FIXTURE, "left", prefix="former_")
    accepted = load.upsert(LIVE_FIXTURES, joined.filter(is_newer), FIXTURE)

    superseded = accepted.filter("former_home_goals IS NOT NULL").selectExpr(
        *FIXTURE, "former_home_goals AS home_goals", "former_away_goals AS away_goals"
    )
    retractions = team_records(superseded).selectExpr(
        *TEAM, *(f"-{n} AS {n}" for n in _LIVE_STAT_COLUMNS)
    )
    _increment_totals(
        load, union_all([team_records(accepted), retractions]), LIVE_TABLE
    )
