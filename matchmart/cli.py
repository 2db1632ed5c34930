"""Load and query a football warehouse. Loads can be run from any scheduler, such as cron."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart import tables
from matchmart.catalog import all_queries
from matchmart.history import jobs as history
from matchmart.operators.checks import IntegrityError, require_no_violations
from matchmart.operators.scd import ChangeRules
from matchmart.plans import (
    daily,
    dimensions,
    integrity,
    single_season,
    source_tables,
    star,
)
from matchmart.reports.published import REPORTS, SPOT_CHECKS, team_history
from matchmart.session import build_session
from matchmart.sources.delivered import SourceReader
from matchmart.sources.landing import Landing
from matchmart.sources.layouts import KINDS, LAYOUTS
from matchmart.sources.retention import unused_folders
from matchmart.sources.scratch import cached
from matchmart.sources.warehouse import Snapshot, Warehouse
from matchmart.streaming import health, landing, matches, snapshots

Command = Callable[[SparkSession, Namespace], DataFrame | None]
Option = Callable[[ArgumentParser], object]

_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}

# Stream name -> (streaming source table, job, any static tables the job reads in full).
_STREAMING_JOBS = {
    "match-facts": (tables.MATCH_RESULTS, matches.append_match_facts, tables.STANDINGS),
    "live-table": (tables.MATCH_RESULTS, matches.update_live_table),
    "weekly-goals": (tables.MATCH_RESULTS, matches.update_weekly_goals),
    "team-history": (tables.STANDING_SNAPSHOTS, snapshots.update_team_history),
    "load-health": (tables.LOAD_LOG, health.update_load_health),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a file drop is rejected or a key check fails."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"matchmart {args.command}"
    )
    try:
        result = args.run(spark, args)
    except (daily.DropsFailed, IntegrityError) as exc:
        print(f"{args.command} failed: {exc}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="matchmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(name: str, help_text: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def _name_argument(choices: Collection[str]) -> Option:
    return _option("name", ", ".join(choices), choices=choices, metavar="name")


_WAREHOUSE = _option(
    "--warehouse", "folder of the warehouse, created if missing", required=True
)
_LANDING = _option("--landing", "folder in which the CSV drops land", required=True)
_TABLES = _option(
    "--tables", "folder of delivered tables, one <table>.parquet each", required=True
)
_TABLES_OR_STORED = _option(
    "--tables", "folder of delivered tables; default: the stored sources"
)
_LOAD_DATE = _option("--load-date", "default: today", type=date.fromisoformat)
_BATCH_SIZE = _option("--files-per-batch", "default: all that are waiting", type=int)
_IGNORE_CASE = _option(
    "--ignore-case",
    "merge names that differ in case or trailing spaces",
    action="store_true",
)
_RETRY_FAILED = _option(
    "--retry-failed", "judge refused drops again", action="store_true"
)
_TEAM = (
    _option("--competition", "the team's competition_id", required=True, type=int),
    _option("--team", "the team's name", required=True),
)
_OUTPUT_OPTIONS = (
    _option("--output", "write all rows to this new Parquet folder"),
    _option("--rows", "how many rows to show otherwise", type=int, default=20),
)


@_command(
    "load-season",
    _WAREHOUSE,
    *(
        _option(f"--{layout.kind}", layout.header, required=True, metavar="CSV")
        for layout in LAYOUTS
    ),
    _option("--league", "the league's name", required=True),
    _option("--country", "the league's country"),
    _option("--season", "the season's name, such as 2021-2022", required=True),
    _option(
        "--start", "the season's first day", required=True, type=date.fromisoformat
    ),
    _option("--drop-date", "default: today", type=date.fromisoformat),
)
def _load_season(spark: SparkSession, args: Namespace) -> None:
    """Load one league's season from three CSV files."""
    report = single_season.load_files(
        Warehouse(spark, args.warehouse),
        single_season.Competition(args.league, args.season, args.start, args.country),
        {kind: getattr(args, kind) for kind in KINDS},
        drop_date=args.drop_date,
    )
    report.raise_for_failures()


@_command(
    "daily-load",
    _WAREHOUSE,
    _LANDING,
    _TABLES,
    _option(
        "--stop-after", "pause after this step, without publishing", choices=daily.STEPS
    ),
    _RETRY_FAILED,
)
def _daily_load(spark: SparkSession, args: Namespace) -> None:
    """Load pending CSV drops, resuming any interrupted run first."""
    report = daily.run_daily_load(
        spark,
        args.landing,
        args.tables,
        args.warehouse,
        stop_after=args.stop_after,
        retry_failed=args.retry_failed,
    )
    report.raise_for_failures()


@_command("stream-drops", _WAREHOUSE, _LANDING, _TABLES, _BATCH_SIZE, _RETRY_FAILED)
def _stream_drops(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files that landed since the last run, including drops that arrive in parts."""
    reader = SourceReader(spark, args.tables)
    landing_zone = Landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    if args.retry_failed:
        landing.retry_failed_drops(warehouse, reader.competitions, reader.seasons)
    if not landing_zone.is_empty:
        landing.load_landed_lines(
            warehouse,
            landing_zone.stream(args.files_per_batch),
            reader.competitions,
            reader.seasons,
            prepare=landing_zone.number_lines,
        )


@_command("stream", _name_argument(_STREAMING_JOBS), _WAREHOUSE, _TABLES, _BATCH_SIZE)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Ingest files added to a source table since the last run."""
    reader = SourceReader(spark, args.tables)
    warehouse = Warehouse(spark, args.warehouse)
    table, job, *static_tables = _STREAMING_JOBS[args.name]
    job(
        warehouse,
        reader.stream(table, args.files_per_batch),
        *map(reader.read, static_tables),
    )


@_command("set-up-sources", _WAREHOUSE, _TABLES, *_OUTPUT_OPTIONS)
def _set_up_sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store source tables for competitions that pass key validation, and show the failures."""
    with Warehouse(spark, args.warehouse).load() as load:
        return source_tables.set_up_sources(load, *_read_sources(load, args)).filter(
            "NOT passed"
        )


@_command("refresh-standings", _WAREHOUSE, _LANDING)
def _refresh_standings(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the stored source standings of each competition with a file in the landing zone."""
    with Warehouse(spark, args.warehouse).load() as load:
        source_tables.refresh_standings(load, Landing(spark, args.landing).read())


@_command("merge-matches", _WAREHOUSE, _LANDING)
def _merge_matches(spark: SparkSession, args: Namespace) -> None:
    """Upsert matches from the landing zone into the stored source results."""
    with Warehouse(spark, args.warehouse).load() as load:
        source_tables.merge_match_files(load, Landing(spark, args.landing).read())


@_command(
    "award-win",
    _WAREHOUSE,
    *_TEAM,
    _option(
        "--ruling", "a name for the decision, which takes effect once", required=True
    ),
)
def _award_win(spark: SparkSession, args: Namespace) -> None:
    """Add a win and the corresponding points to a team in the stored source standings."""
    team_filter = (F.col("competition_id") == args.competition) & (
        F.col("team") == args.team
    )
    with Warehouse(spark, args.warehouse).load() as load:
        if load.read(tables.SOURCE_STANDINGS).filter(team_filter).isEmpty():
            raise LookupError(
                f"competition {args.competition} has no team {args.team!r}"
            )
        source_tables.award_win(load, team_filter, args.ruling)


@_command("first-load", _WAREHOUSE, _TABLES, _IGNORE_CASE, *_OUTPUT_OPTIONS)
def _first_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the input as typed source tables and build the star schema from them."""
    reader = SourceReader(spark, args.tables)
    with Warehouse(spark, args.warehouse).load() as load:
        reference_dfs = (reader.competitions, reader.seasons)
        star.first_load(
            load, *reader.sources, *reference_dfs, ignore_case=args.ignore_case
        )
    return star.summarize_tables(load)


@_command(
    "reload",
    _WAREHOUSE,
    _TABLES_OR_STORED,
    _LOAD_DATE,
    _option(
        "--discard-history", "rebuild the teams without history", action="store_true"
    ),
    _IGNORE_CASE,
    *_OUTPUT_OPTIONS,
)
def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the team, player and position dimensions and both fact tables."""
    with Warehouse(spark, args.warehouse).load() as load:
        star.reload(
            load,
            *(SourceReader(spark, args.tables).sources if args.tables else ()),
            load_date=args.load_date,
            keep_history=not args.discard_history,
            ignore_case=args.ignore_case,
        )
    return star.summarize_tables(load)


@_command("check-keys", _WAREHOUSE)
def _check_keys(spark: SparkSession, args: Namespace) -> None:
    """Show all primary and foreign key checks for the star schema, and fail on any violation."""
    with cached(
        integrity.check_keys(Warehouse(spark, args.warehouse).snapshot())
    ) as report:
        report.show(truncate=False)
        require_no_violations(report)


@_command("history-start", _WAREHOUSE)
def _history_start(spark: SparkSession, args: Namespace) -> None:
    """Add SCD columns to the team dimension, effective from the start of each season."""
    with Warehouse(spark, args.warehouse).load() as load:
        history.start(load, *dimensions.read_reference_data(load))


@_command("history-adopt", _WAREHOUSE, _TABLES)
def _history_adopt(spark: SparkSession, args: Namespace) -> None:
    """Register the source team versions as the team dimension without copying the data."""
    versions_path = SourceReader(spark, args.tables).path(tables.TEAM_VERSIONS)
    with Warehouse(spark, args.warehouse).load() as load:
        load.adopt(tables.DIM_TEAM_HISTORY, versions_path)


@_command("history-update", _WAREHOUSE, _TABLES_OR_STORED, _LOAD_DATE)
def _history_update(spark: SparkSession, args: Namespace) -> None:
    """Insert a new version for each team whose points or position changed."""
    with Warehouse(spark, args.warehouse).load() as load:
        standings, *_ = _read_sources(load, args)
        rules = ChangeRules(protect_intervals=True)
        history.update(load, standings, args.load_date or date.today(), rules)


@_command("history-catch-up", _WAREHOUSE, _TABLES)
def _history_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Apply the backlog of dated standings snapshots to the team history."""
    with Warehouse(spark, args.warehouse).load() as load:
        history.catch_up(load, SourceReader(spark, args.tables).standing_snapshots)


@_command("history-backfill", _WAREHOUSE, _TABLES)
def _history_backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the team history from snapshots only and update the fact tables' foreign keys."""
    with Warehouse(spark, args.warehouse).load() as load:
        history.backfill(load, SourceReader(spark, args.tables).standing_snapshots)


@_command("history-repair", _WAREHOUSE)
def _history_repair(spark: SparkSession, args: Namespace) -> None:
    """Repair gaps, overlaps and duplicate versions in the team history."""
    with Warehouse(spark, args.warehouse).load() as load:
        history.repair(load)


@_command("query", _name_argument(all_queries()), _TABLES, *_OUTPUT_OPTIONS)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on the input tables."""
    return all_queries()[args.name](spark, args.tables)


@_command("report", _name_argument(REPORTS | SPOT_CHECKS), _WAREHOUSE, *_OUTPUT_OPTIONS)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named report or spot check on the published star schema."""
    return (REPORTS | SPOT_CHECKS)[args.name](
        Warehouse(spark, args.warehouse).snapshot()
    )


@_command("team-history", _WAREHOUSE, *_TEAM, *_OUTPUT_OPTIONS)
def _team_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one team's stored versions, oldest first."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    return team_history(snapshot, args.competition, args.team)


@_command(
    "sql",
    _option("statement", "a query over the tables' names"),
    _WAREHOUSE,
    *_OUTPUT_OPTIONS,
)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the published tables."""
    Warehouse(spark, args.warehouse).snapshot().create_views()
    return spark.sql(args.statement)


@_command("unused-folders", _WAREHOUSE)
def _unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List folders that the latest warehouse version no longer needs, without deleting them."""
    for folder in unused_folders(Warehouse(spark, args.warehouse)):
        print(folder)


def _read_sources(snapshot: Snapshot, args: Namespace) -> Sequence[DataFrame]:
    if args.tables:
        return SourceReader(snapshot.spark, args.tables).sources
    return source_tables.read_stored_sources(snapshot)
