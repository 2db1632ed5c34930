"""Team history queries over a directory of source tables.

Jobs run against a new warehouse in the cluster's shared storage. Validity dates are returned as
strings because the open-ended sentinel, 9999-12-31, exceeds the timestamp range of many clients.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart import league
from matchmart.history import jobs, views
from matchmart.history.jobs import TEAM_HISTORY
from matchmart.league import COMPETITION
from matchmart.operators import scd
from matchmart.operators.lookups import lookup, only_in
from matchmart.plans import dimensions, facts
from matchmart.sources.delivered import SourceReader
from matchmart.sources.warehouse import Warehouse
from matchmart.tables import (
    DIM_TEAM,
    DIM_TEAM_HISTORY,
    FACT_TEAM_MATCHES,
    STANDINGS_STATS,
    TEAM,
    TEAM_VERSIONS,
)

# Effective date of the source standings when the caller does not specify one.
DEFAULT_LOAD_DATE = date(2025, 11, 27)

_VALIDITY_EXPRS = (
    "string(valid_from) AS valid_from",
    "string(valid_to) AS valid_to",
    "is_current",
)
_HISTORY_EXPRS = (*_VALIDITY_EXPRS, *TEAM_HISTORY.current)


def team_history_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the team dimension for teams that have a season, then initialize its SCD history."""
    reader = SourceReader(spark, source_dir)
    reference_dfs = (reader.competitions, reader.seasons)
    competitions_with_season = league.competition_seasons(*reference_dfs).select(
        *COMPETITION
    )
    teams = league.latest_standings(
        only_in(reader.standings, competitions_with_season, COMPETITION)
    )
    with Warehouse.in_shared_folder(spark).load() as load:
        dimensions.rebuild(load, DIM_TEAM, teams)
        jobs.start(load, *reference_dfs)
    return load.read(DIM_TEAM_HISTORY).selectExpr(
        "team_key", *TEAM, *STANDINGS_STATS, *_HISTORY_EXPRS
    )


def team_history_update(
    spark: SparkSession, source_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Merge the standings into the stored history and return all resulting versions."""
    reader = SourceReader(spark, source_dir)
    with Warehouse.in_shared_folder(spark).load() as load:
        load.adopt(DIM_TEAM_HISTORY, reader.path(TEAM_VERSIONS))
        max_existing_key = load.last_key(DIM_TEAM_HISTORY)
        jobs.update(load, reader.standings, load_date)
    versions = _with_old_key(load.read(DIM_TEAM_HISTORY), max_existing_key)
    return versions.selectExpr(
        "team_key", "old_key", *TEAM, *STANDINGS_STATS, *_HISTORY_EXPRS
    )


def reload_keeping_history(
    spark: SparkSession, source_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Reload the matches while preserving history, and return a change summary per team."""
    reader = SourceReader(spark, source_dir)
    standings = reader.standings
    with Warehouse.in_shared_folder(spark).load() as load:
        load.adopt(DIM_TEAM_HISTORY, reader.path(TEAM_VERSIONS))
        base_keys = facts.get_team_keys(load)
        jobs.reload_matches(load, standings, reader.match_results, load_date)

    current_version_expr = (
        "max(struct(team_key, pld, pts, pos)) FILTER (WHERE is_current)"
    )
    teams = (
        load.read(DIM_TEAM_HISTORY)
        .groupBy(*TEAM)
        .agg(
            F.count("*").alias("versions"),
            F.expr(current_version_expr).alias("current"),
        )
        .select(*TEAM, "versions", "current.*")
    )
    source_teams = league.distinct_teams(standings).withColumn("listed", F.lit(True))
    home_match_counts = load.read(FACT_TEAM_MATCHES).groupBy("home_team_key").count()
    teams = lookup(teams, source_teams, TEAM, "left")
    teams = lookup(teams, base_keys, TEAM, "left", prefix="base_")
    return lookup(
        teams, home_match_counts, {"team_key": "home_team_key"}, "left"
    ).selectExpr(
        *TEAM,
        """CASE WHEN listed IS NULL THEN 'absent' WHEN base_team_key IS NULL THEN 'new'
                WHEN team_key <> base_team_key THEN 'changed' ELSE 'same' END AS action""",
        "versions",
        "pld",
        "pts",
        "pos",
        "coalesce(count, 0) AS home_matches",
    )


def history_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the snapshot backlog to the stored history and return all resulting versions."""
    reader = SourceReader(spark, source_dir)
    with Warehouse.in_shared_folder(spark).load() as load:
        load.adopt(DIM_TEAM_HISTORY, reader.path(TEAM_VERSIONS))
        max_existing_key = load.last_key(DIM_TEAM_HISTORY)
        jobs.catch_up(load, reader.standing_snapshots)
    versions = _with_old_key(load.read(DIM_TEAM_HISTORY), max_existing_key)
    return versions.selectExpr(
        "team_key", "old_key", *TEAM, "pts", "pos", *_HISTORY_EXPRS
    )


def history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and return the history using only the snapshot archive."""
    with Warehouse.in_shared_folder(spark).load() as load:
        jobs.backfill(load, SourceReader(spark, source_dir).standing_snapshots)
    return load.read(DIM_TEAM_HISTORY).selectExpr(
        "team_key", *TEAM, *STANDINGS_STATS, *_HISTORY_EXPRS
    )


def history_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the stored history and return the retained versions, flagging the modified ones."""
    with Warehouse.in_shared_folder(spark).load() as load:
        load.adopt(
            DIM_TEAM_HISTORY, SourceReader(spark, source_dir).path(TEAM_VERSIONS)
        )
        jobs.repair(load)
    repaired_df = load.read(jobs.REPAIRED_HISTORY)
    return repaired_df.selectExpr(
        "team_key", *TEAM, "pts", "pos", *_HISTORY_EXPRS, "repaired"
    )


def history_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview an update: return teams whose points or position differ from the current version."""
    reader = SourceReader(spark, source_dir)
    latest = league.latest_standings(reader.standings)
    return scd.detect_changes(reader.team_versions, latest, TEAM_HISTORY).selectExpr(
        *TEAM,
        "base_team_key AS team_key",
        "base_pts AS old_pts",
        "base_pos AS old_pos",
        "pts AS new_pts",
        "pos AS new_pos",
    )


def history_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current state of the team dimension, one row per team."""
    current_versions = scd.get_current_versions(
        SourceReader(spark, source_dir).team_versions, TEAM_HISTORY
    )
    return current_versions.selectExpr(
        *TEAM,
        "team_key",
        "pts",
        "pos",
        "string(valid_from) AS valid_from",
        "current_rows",
    )


def history_as_of_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each match with both teams' match-day points and positions, and current points."""
    reader = SourceReader(spark, source_dir)
    columns = ("pts", "pos", "current_pts")
    joined_df = views.join_versions_as_of_match_date(
        reader.match_results, reader.team_versions, columns
    )
    renamed_df = joined_df.withColumnsRenamed(
        {"home_team_key": "home_key", "away_team_key": "away_key"}
    )
    team_columns = (
        f"{venue}_{name}" for venue in league.VENUES for name in ("key", *columns)
    )
    return renamed_df.select("match_id", *team_columns)


def history_previous_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each version with the previous version's points and position, and the gain in each."""
    versions = scd.with_previous_values(
        SourceReader(spark, source_dir).team_versions, TEAM_HISTORY
    )
    return versions.selectExpr(
        "team_key",
        *TEAM,
        "pts",
        "pos",
        "previous_pts",
        "previous_pos",
        "bigint(pts) - previous_pts AS pts_gained",
        "bigint(previous_pos) - pos AS places_gained",
    )


def history_of_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full history of every team currently in first place, oldest version first."""
    is_leader = F.expr("is_current AND pos = 1")
    leader_history = scd.get_member_history(
        SourceReader(spark, source_dir).team_versions, TEAM_HISTORY, is_leader
    )
    return leader_history.selectExpr(
        "team_key", *TEAM, "version_no", "pts", "current_pts", *_VALIDITY_EXPRS
    )


def history_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each competition's recorded standings as of every month end in its season."""
    reader = SourceReader(spark, source_dir)
    return views.month_end_snapshots(
        reader.team_versions, reader.competitions, reader.seasons
    )


def history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each team for bad current flags, inverted intervals, gaps, overlaps and stale values."""
    return scd.audit_history(
        SourceReader(spark, source_dir).team_versions, TEAM_HISTORY
    )


def results_by_table_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize how often the higher-ranked team won, by position gap on the match date."""
    reader = SourceReader(spark, source_dir)
    matches = league.valid_matches(reader.match_results, reader.standings)
    return views.results_by_table_gap(matches, reader.team_versions)


def _with_old_key(versions: DataFrame, max_existing_key: int) -> DataFrame:
    """Add ``old_key``, which is null for new versions (keys above ``max_existing_key``)."""
    key = F.col("team_key")
    return versions.withColumn("old_key", F.when(key <= max_existing_key, key))
