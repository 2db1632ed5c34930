"""Data quality checks exposed as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from matchmart import league
from matchmart.operators.checks import find_duplicate_keys
from matchmart.quality import constraints, deliveries, names, reconciliation
from matchmart.sources.delivered import SourceReader
from matchmart.sources.warehouse import Warehouse
from matchmart.tables import TEAM


def duplicate_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return teams duplicated in a competition's standings, which violates the primary key."""
    return find_duplicate_keys(SourceReader(spark, folder).standings, TEAM)


def orphan_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return team names in results and player rows that are missing from the standings."""
    reader = SourceReader(spark, folder)
    return names.orphan_teams(
        reader.match_results, reader.player_stats, reader.standings
    )


def orphan_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely team for each misspelled name."""
    return names.suggest_teams(
        orphan_teams(spark, folder), SourceReader(spark, folder).standings
    )


def team_lookup_ignoring_case(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each result's teams as a database with case-insensitive collation would."""
    reader = SourceReader(spark, folder)
    return names.resolve_ignoring_case(reader.match_results, reader.standings)


def player_lookup_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Report where joining players on name and jersey alone would duplicate fact rows."""
    return names.measure_player_lookup_fanout(SourceReader(spark, folder).player_stats)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and duplicate values for each declared or natural key."""
    return constraints.validate_primary_keys(SourceReader(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphan rows for each foreign key."""
    return constraints.validate_foreign_keys(SourceReader(spark, folder))


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report violations of each nullability, string length and integer range constraint."""
    return constraints.validate_column_rules(SourceReader(spark, folder))


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each landed file for changed headers, wrong delimiters and duplicate lines."""
    return deliveries.audit_files(SourceReader(spark, folder).csv_lines)


def drop_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each file against the previous drop to find corrections and no-op reloads."""
    return deliveries.diff_consecutive_drops(SourceReader(spark, folder).csv_lines)


def score_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return fixtures whose score was corrected by a later report, with the delay in days."""
    return deliveries.find_conflicting_scores(SourceReader(spark, folder).match_results)


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the numeric player values that cleaning silently coerces to 0, by reason."""
    return deliveries.profile_numeric_coercion(SourceReader(spark, folder).player_stats)


def fact_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile all source rows as loaded into a fact table or dropped by a lookup, with reasons."""
    with Warehouse.in_shared_folder(spark).load() as load:
        return reconciliation.reconcile_source_rows(load, SourceReader(spark, folder))


def standings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile published standings with results to find deductions, missing results and typos."""
    reader = SourceReader(spark, folder)
    matches = league.valid_matches(reader.match_results, reader.standings)
    return reconciliation.reconcile_standings(reader.standings, matches)


def player_goal_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each team's match goals with the goals credited to its players."""
    reader = SourceReader(spark, folder)
    standings = reader.standings
    return reconciliation.reconcile_player_goals(
        standings,
        league.valid_matches(reader.match_results, standings),
        league.complete_players(reader.player_stats),
    )
