"""Report queries that run on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from matchmart import league
from matchmart.operators.lookups import only_in
from matchmart.reports import estimates, matches, players, runs, teams
from matchmart.sources.delivered import SourceReader
from matchmart.sources.warehouse import Warehouse
from matchmart.tables import FIXTURE, PLAYER, TEAM


def home_away_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's home and away performance."""
    return teams.home_away_performance(_matches(SourceReader(spark, folder)))


def team_weak_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's goals conceded and win/loss ratio."""
    reader = SourceReader(spark, folder)
    return teams.weak_points(
        _matches(reader), league.hot_competitions(reader.standings)
    )


def team_season_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's running points, running goal difference and five-match form."""
    reader = SourceReader(spark, folder)
    return teams.season_trend(_matches(reader), league.hot_teams(reader.match_results))


def team_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's longest winning, unbeaten, losing and goalless streaks."""
    reader = SourceReader(spark, folder)
    return teams.streaks(_matches(reader), league.hot_teams(reader.match_results))


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each competition's standings from its match results."""
    reader = SourceReader(spark, folder)
    return teams.league_table(
        _matches(reader), league.hot_competitions(reader.standings)
    )


def league_table_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standings after each match week."""
    reader = SourceReader(spark, folder)
    return teams.league_table_by_week(
        _matches(reader), league.hot_competitions(reader.standings)
    )


def season_over_season(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each club's points per match with the previous season."""
    reader = SourceReader(spark, folder)
    return teams.season_over_season(
        _matches(reader), reader.competitions, reader.seasons
    )


def average_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average goals per match in each competition."""
    return matches.average_goals(_matches(SourceReader(spark, folder)))


def top_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-scoring matchups in each competition."""
    return matches.top_matchups(_matches(SourceReader(spark, folder)))


def home_away_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare home and away goals for each team and each competition."""
    return matches.home_away_goals(_matches(SourceReader(spark, folder)))


def goals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compare scoring and home advantage across countries and seasons."""
    reader = SourceReader(spark, folder)
    return matches.goals_rollup(_matches(reader), reader.competitions)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return head-to-head records between the clubs in each league, across all seasons."""
    reader = SourceReader(spark, folder)
    return matches.head_to_head(_matches(reader), reader.competitions)


def fact_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return five match facts for spot-checking a load."""
    facts = _matches(SourceReader(spark, folder))
    return matches.preview(
        facts.select("match_id", *FIXTURE, "home_goals", "away_goals")
    )


def player_fact_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return five player facts for spot-checking a load."""
    facts = _get_valid_players(SourceReader(spark, folder))
    return matches.preview(facts.select(*TEAM, *PLAYER, "goals", "appearances"))


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each competition's top ten scorers, overall and by position."""
    return players.top_scorers(_get_valid_players(SourceReader(spark, folder)))


def goals_per_appearance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each competition's top ten players by goals per appearance."""
    return players.goals_per_appearance(_get_valid_players(SourceReader(spark, folder)))


def sale_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return players who score at less than half the rate for their position."""
    return players.sale_candidates(_get_valid_players(SourceReader(spark, folder)))


def player_of_season(spark: SparkSession, folder: str) -> DataFrame:
    """Select each competition's player of the season."""
    return players.player_of_season(_get_valid_players(SourceReader(spark, folder)))


def squad_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each squad's size, disciplinary record and top scorer's share of goals."""
    reader = SourceReader(spark, folder)
    squads = players.squad_report(league.complete_players(reader.player_stats))
    return only_in(squads, league.distinct_teams(reader.standings), TEAM)


def latest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest runs per competition, flagging the five latest overall."""
    return runs.latest_runs(SourceReader(spark, folder).load_log)


def run_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return sequences of consecutive failed loads and their recovery times."""
    return runs.outages(SourceReader(spark, folder).load_log)


def missed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges in which no load started for a competition."""
    return runs.missed_runs(SourceReader(spark, folder).load_log)


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct players per season, per country and overall."""
    reader = SourceReader(spark, folder)
    sketches = estimates.sketch_players(reader.player_stats, reader.competitions)
    with Warehouse.in_shared_folder(spark).load() as load:
        load.append(estimates.PLAYER_SKETCHES, sketches)
    return estimates.estimate_distinct_players(load.read(estimates.PLAYER_SKETCHES))


def approx_scoring_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate scoring rate percentiles for each position."""
    return estimates.estimate_scoring_quantiles(
        SourceReader(spark, folder).player_stats
    )


def approx_run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate load duration percentiles by month and status."""
    return estimates.estimate_run_durations(SourceReader(spark, folder).load_log)


def _matches(reader: SourceReader) -> DataFrame:
    return league.valid_matches(reader.match_results, reader.standings)


def _get_valid_players(reader: SourceReader) -> DataFrame:
    return league.valid_players(reader.player_stats, reader.standings)
