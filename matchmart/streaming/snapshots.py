"""Maintain the SCD Type 2 team dimension from a stream of dated standings snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.history.jobs import TEAM_HISTORY, versions_from_snapshots
from matchmart.operators import scd
from matchmart.operators.lookups import lookup
from matchmart.schema import Field
from matchmart.sources.warehouse import Load, Warehouse
from matchmart.streaming.runner import process_available_batches
from matchmart.tables import (
    DIM_TEAM_HISTORY,
    STANDING_SNAPSHOTS,
    TEAM,
    competition_table,
)

ACCEPTED_SNAPSHOTS = competition_table("accepted_snapshots", STANDING_SNAPSHOTS.fields)
REJECTED_SNAPSHOTS = competition_table(
    "rejected_snapshots",
    (*STANDING_SNAPSHOTS.fields, Field("reason", "string", required=True)),
)


def update_team_history(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Merge new snapshots into the stored history of the affected teams.

    A late-arriving row can invalidate previously accepted rows, so each team's versions are
    rebuilt from its accepted snapshots. Versions with an unchanged ``valid_from`` keep their
    surrogate keys, and only the affected teams' partitions are read and written. This stream
    must be the only writer of the history.
    """
    published = warehouse.snapshot()
    if published.is_loaded(DIM_TEAM_HISTORY) and not published.is_loaded(
        ACCEPTED_SNAPSHOTS
    ):
        raise ValueError(
            "the team dimension was filled by another job; use a warehouse of its own"
        )
    process_available_batches(snapshots, warehouse, "team_history", _apply_snapshots)


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the rejection reason, or null for valid rows.

    A row is rejected as ``overtaken`` (out of order) if a complete row for the same team with a
    later snapshot date was received before it.
    """
    is_complete = F.expr("pts IS NOT NULL AND pos IS NOT NULL")
    join_keys = [*TEAM, "snapshot_date"]
    team_window = Window.partitionBy(*TEAM).orderBy(F.desc("snapshot_date"))
    later_dates_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    deadlines = (
        snapshots.filter(is_complete)
        .groupBy(*join_keys)
        .agg(
            F.expr("min(received_at) AS first_in"),
            F.expr("max(received_at) AS last_in"),
        )
        .withColumn("deadline", F.min("first_in").over(later_dates_window))
        .filter("last_in > deadline")
        .select(*join_keys, "deadline")
    )
    is_late = F.expr("received_at > deadline")
    reason = F.when(~is_complete, "missing_figures").when(is_late, "overtaken")
    return (
        lookup(snapshots, deadlines, join_keys, "left")
        .withColumn("reason", reason)
        .drop("deadline")
    )


def _apply_snapshots(load: Load, batch: DataFrame) -> None:
    affected_teams = batch.select(*TEAM).distinct()
    validated = validate_snapshots(
        batch.unionByName(load.matching(ACCEPTED_SNAPSHOTS, affected_teams))
    )
    accepted, rejected = load.write_split(
        validated, F.isnull("reason"), ACCEPTED_SNAPSHOTS, REJECTED_SNAPSHOTS
    )
    versions = versions_from_snapshots(load.upsert(ACCEPTED_SNAPSHOTS, accepted, TEAM))
    load.append(REJECTED_SNAPSHOTS, rejected)

    join_keys = [*TEAM, "valid_from"]
    existing_keys = load.matching(DIM_TEAM_HISTORY, affected_teams).select(
        "team_key", *join_keys
    )
    joined = lookup(versions, existing_keys, join_keys, "left")
    keyed_versions = scd.assign_version_keys(
        joined, TEAM_HISTORY, load.last_key(DIM_TEAM_HISTORY)
    )
    load.upsert(DIM_TEAM_HISTORY, keyed_versions, TEAM)
