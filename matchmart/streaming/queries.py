"""Query entry points that run the streaming jobs on a folder of source tables.

Each reads its table as a file stream, processes all available data and returns the stored result.
Given a warehouse ``root``, it resumes from the checkpoint there and reads only new files.
Otherwise it creates a new warehouse in the cluster's shared folder.
"""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from matchmart import league, tables
from matchmart.operators.lookups import lookup
from matchmart.sources.delivered import SourceReader
from matchmart.sources.warehouse import Warehouse
from matchmart.streaming import health, landing, matches, snapshots


def daily_load_stream(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load CSV drops as they land and return each competition's publication status."""
    source, warehouse = _open_source_and_warehouse(spark, folder, root)
    lines = source.stream(tables.CSV_LINES)
    landing.load_landed_lines(warehouse, lines, source.competitions, source.seasons)
    return landing.get_publication_status(warehouse.snapshot())


def scheduled_load_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery of the scheduled load and return each drop's status before and after.

    The first run fails, producing a log entry and an alert, and the second loads all drops.
    Missing league seasons are then filled in and the rejected drops are retried.
    """
    source, warehouse = _open_source_and_warehouse(spark, folder, None)
    lines = source.stream(tables.CSV_LINES)
    reference_data = (source.competitions, source.seasons)
    with suppress(StreamingQueryException):
        landing.load_landed_lines(
            warehouse, lines, *reference_data, prepare=_simulate_failure
        )
    landing.load_landed_lines(warehouse, lines, *reference_data)
    before = warehouse.read(tables.RUN_LOG).selectExpr(
        *tables.DROP, "load_status AS first_status"
    )
    corrected_competitions = league.fill_missing_seasons(*reference_data, drops=before)
    landing.retry_failed_drops(warehouse, corrected_competitions, source.seasons)
    after = landing.get_drop_outcomes(warehouse.snapshot())
    return lookup(
        before, after.withColumnRenamed("load_status", "final_status"), tables.DROP
    )


def team_history_stream(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build team history from the snapshot stream and return it with dates cast to strings."""
    source, warehouse = _open_source_and_warehouse(spark, folder, root)
    snapshots.update_team_history(warehouse, source.stream(tables.STANDING_SNAPSHOTS))
    return warehouse.read(tables.DIM_TEAM_HISTORY).selectExpr(
        *tables.TEAM,
        "string(valid_from) AS valid_from",
        "string(valid_to) AS valid_to",
        "pts",
        "pos",
        "is_current",
        "current_pts",
        "current_pos",
    )


def stream_match_facts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Append incoming result reports to the match fact table and return totals per competition."""
    source, warehouse = _open_source_and_warehouse(spark, folder, root)
    matches.append_match_facts(
        warehouse, source.stream(tables.MATCH_RESULTS), source.standings
    )
    return matches.match_fact_totals(warehouse.snapshot())


def stream_live_table(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update and return the live standings. Corrections supersede earlier reports."""
    source, warehouse = _open_source_and_warehouse(spark, folder, root)
    matches.update_live_table(warehouse, source.stream(tables.MATCH_RESULTS))
    return warehouse.read(matches.LIVE_TABLE)


def stream_weekly_goals(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update weekly goal totals from the report stream and return them with late report counts."""
    source, warehouse = _open_source_and_warehouse(spark, folder, root)
    matches.update_weekly_goals(warehouse, source.stream(tables.MATCH_RESULTS))
    return warehouse.read(matches.WEEKLY_GOALS)


def stream_load_health(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stream the run log and return each competition's last success and open failures."""
    source, warehouse = _open_source_and_warehouse(spark, folder, root)
    health.update_load_health(warehouse, source.stream(tables.LOAD_LOG))
    return health.load_health(warehouse.snapshot())


def _simulate_failure(batch: DataFrame) -> DataFrame:
    raise OSError("rehearsed breakdown of the scheduled load")


def _open_source_and_warehouse(
    spark: SparkSession, folder: str, root: str | None
) -> tuple[SourceReader, Warehouse]:
    warehouse = Warehouse(spark, root) if root else Warehouse.in_shared_folder(spark)
    return SourceReader(spark, folder), warehouse
