"""Load jobs exposed as queries over a directory of input tables.

Each query runs its job against a new warehouse in the cluster's shared directory and returns the
stored result. To persist a warehouse across runs, call the jobs directly or use the CLI.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart import league, tables
from matchmart.league import COMPETITION
from matchmart.operators.lookups import lookup, lookup_via_map, only_in
from matchmart.operators.sizing import is_large
from matchmart.plans import (
    dimensions,
    facts,
    source_tables,
    star,
)
from matchmart.session import run_in_parallel
from matchmart.sources.delivered import SourceReader
from matchmart.sources.scratch import new_output_path
from matchmart.sources.warehouse import Warehouse
from matchmart.tables import DROP, STANDINGS_STATS, FIXTURE, PLAYER, TEAM

_LINE_STATUS_COLUMNS = ("accepted", "file_ok")
_MATCH_COLUMNS = ("match_date", "home_team", "away_team", "home_goals", "away_goals")


def clean_players(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed player table from the staged string columns and return it."""
    with Warehouse.in_shared_folder(spark).load() as load:
        players = source_tables.build_typed_players(
            SourceReader(spark, folder).player_stats
        )
        load.replace(tables.SOURCE_PLAYERS, players)
    return load.read(tables.SOURCE_PLAYERS)


def source_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Store competitions with valid team names and return violation counts per competition."""
    reader = SourceReader(spark, folder)
    with Warehouse.in_shared_folder(spark).load() as load:
        return source_tables.set_up_sources(load, *reader.sources)


def refresh_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the standings of each competition with a new file and return the full table."""
    reader = SourceReader(spark, folder)
    with Warehouse.in_shared_folder(spark).load() as load:
        load.replace(tables.SOURCE_STANDINGS, reader.standings)
        source_tables.refresh_standings(load, reader.csv_lines)
    return load.read(tables.SOURCE_STANDINGS)


def merge_match_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the match files into the stored results and return each row with its merge action."""
    reader = SourceReader(spark, folder)
    with Warehouse.in_shared_folder(spark).load() as load:
        load.adopt(tables.SOURCE_MATCHES, reader.path(tables.MATCH_RESULTS))
        last_id = source_tables.merge_match_files(load, reader.csv_lines)
    return load.read(tables.SOURCE_MATCHES).selectExpr(
        "match_id",
        f"IF(match_id > {last_id}, NULL, match_id) AS old_id",
        *FIXTURE,
        "score",
        f"""CASE WHEN match_id > {last_id} THEN 'inserted'
                 WHEN drop_date IS NOT NULL THEN 'updated' ELSE 'kept' END AS action""",
    )


def award_win(spark: SparkSession, folder: str) -> DataFrame:
    """Award an extra win to every second-placed team and return the corrected standings."""
    is_runner_up = F.col("pos").eqNullSafe(2)
    with Warehouse.in_shared_folder(spark).load() as load:
        load.replace(tables.SOURCE_STANDINGS, SourceReader(spark, folder).standings)
        source_tables.award_win(load, is_runner_up, ruling="runners-up")
    return load.read(tables.SOURCE_STANDINGS).select(
        *TEAM, *STANDINGS_STATS, is_runner_up.alias("awarded")
    )


def dim_season_league(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the season and league dimensions and return each league joined to its season."""
    reader = SourceReader(spark, folder)
    with Warehouse.in_shared_folder(spark).load() as load:
        dimensions.seed_seasons_and_leagues(
            load, reader.competitions, reader.seasons, dense=True
        )
    return lookup(
        load.read(tables.DIM_LEAGUE),
        load.read(tables.DIM_DATE),
        ["season_name"],
        "left",
    )


def dim_team(spark: SparkSession, folder: str) -> DataFrame:
    """Build the team dimension from the standings and return it."""
    teams = league.latest_standings(SourceReader(spark, folder).standings)
    with Warehouse.in_shared_folder(spark).load() as load:
        dimensions.rebuild(load, tables.DIM_TEAM, teams, dense=True)
    return load.read(tables.DIM_TEAM).withColumnRenamed("team", "team_name")


def dim_player(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the player dimension, with one row per name, jersey and position."""
    members = dimensions.build_player_members(SourceReader(spark, folder).player_stats)
    with Warehouse.in_shared_folder(spark).load() as load:
        dimensions.rebuild(load, tables.DIM_PLAYER, members, dense=True)
    return load.read(tables.DIM_PLAYER).withColumnsRenamed(
        {"player": "player_name", "position_name": "full_position_text"}
    )


def dim_position(spark: SparkSession, folder: str) -> DataFrame:
    """Build the position dimension from the distinct position strings and return it."""
    members = dimensions.build_position_members(
        SourceReader(spark, folder).player_stats
    )
    with Warehouse.in_shared_folder(spark).load() as load:
        dimensions.rebuild(load, tables.DIM_POSITION, members, dense=True)
    return load.read(tables.DIM_POSITION)


def dim_player_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the player dimension incrementally by season and return each member's season range."""
    reader = SourceReader(spark, folder)
    seasons = reader.seasons
    with Warehouse.in_shared_folder(spark).load() as load:
        dimensions.load_player_seasons(
            load, reader.player_stats, reader.competitions, seasons
        )
    members = load.read(dimensions.DIM_PLAYER_BY_SEASON)
    for column in ("first_season", "last_season"):
        names = seasons.selectExpr(
            f"start_date AS {column}_start", f"season_name AS {column}"
        )
        members = lookup_via_map(members, names, f"{column}_start", column)
    return members.select(
        "player_key", *PLAYER, "first_season", "last_season", "season_count"
    )


def fact_match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Load the match fact table and its three dimensions, and return the facts with team names."""
    reader = SourceReader(spark, folder)
    teams = league.latest_standings(reader.standings)
    is_large_input = is_large(reader.match_results)
    with Warehouse.in_shared_folder(spark).load() as load:
        run_in_parallel(
            spark,
            lambda: dimensions.rebuild(
                load, tables.DIM_TEAM, teams, hashed=is_large_input
            ),
            lambda: dimensions.seed_seasons_and_leagues(
                load, reader.competitions, reader.seasons
            ),
        )
        facts.load_match_fact(load, reader.match_results, facts.get_team_keys(load))
    keys = ("date_key", "league_key", "home_team_key", "away_team_key")
    return star.matches(load).select(
        "match_id", "competition_id", *keys, *_MATCH_COLUMNS
    )


def fact_player_season(spark: SparkSession, folder: str) -> DataFrame:
    """Load the player fact table and all five dimensions, and return the facts with names."""
    reader = SourceReader(spark, folder)
    stats = reader.player_stats
    teams = league.latest_standings(reader.standings)
    players = dimensions.build_player_members(stats)
    positions = dimensions.build_position_members(stats)
    is_large_input = is_large(stats)
    with Warehouse.in_shared_folder(spark).load() as load:
        run_in_parallel(
            spark,
            lambda: dimensions.rebuild(
                load, tables.DIM_PLAYER, players, hashed=is_large_input
            ),
            lambda: dimensions.rebuild(load, tables.DIM_POSITION, positions),
            lambda: dimensions.rebuild(
                load, tables.DIM_TEAM, teams, hashed=is_large_input
            ),
            lambda: dimensions.seed_seasons_and_leagues(
                load, reader.competitions, reader.seasons
            ),
        )
        typed_players = source_tables.build_typed_players(stats)
        facts.load_player_fact(load, typed_players, facts.get_team_keys(load))
    return star.read_player_facts(load, with_team=True).select(
        "competition_id", *tables.DIMENSIONS, "team", *PLAYER, "goals", "appearances"
    )


def warehouse_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the star schema and return the row count of each table."""
    reader = SourceReader(spark, folder)
    with Warehouse.in_shared_folder(spark).load() as load:
        star.first_load(load, *reader.sources, reader.competitions, reader.seasons)
    return star.summarize_tables(load)


def warehouse_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a published star schema from its sources and return fact counts per team."""
    reader = SourceReader(spark, folder)
    warehouse = Warehouse.in_shared_folder(spark)
    with warehouse.load() as load:
        star.first_load(load, *reader.sources, reader.competitions, reader.seasons)
    with warehouse.load() as load:
        star.reload(load)
    return star.count_facts_per_team(warehouse.snapshot())


def star_load_ignoring_case(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema ignoring case and trailing spaces, and return fact counts per member."""
    reader = SourceReader(spark, folder)
    with Warehouse.in_shared_folder(spark).load() as load:
        star.first_load(
            load, *reader.sources, reader.competitions, reader.seasons, ignore_case=True
        )
    return star.count_facts_per_member(load)
