"""Reports that read from a published star schema snapshot rather than the source tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.league import hot_competitions, hot_teams
from matchmart.plans import star
from matchmart.reports import matches, players, runs, teams
from matchmart.sources.warehouse import Snapshot
from matchmart.streaming.matches import match_fact_totals
from matchmart.tables import DIM_LEAGUE, DIM_TEAM, DIM_TEAM_HISTORY, RUN_LOG

Report = Callable[[Snapshot], DataFrame]


def _make_match_report(
    report: Callable[..., DataFrame], *arg_getters: Callable[[Snapshot], object]
) -> Report:
    return lambda snapshot: report(
        star.matches(snapshot), *(get_arg(snapshot) for get_arg in arg_getters)
    )


def _make_player_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda snapshot: report(star.read_player_facts(snapshot))


def _make_run_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda snapshot: report(snapshot.read(RUN_LOG))


def _find_hot_competitions(snapshot: Snapshot) -> DataFrame | None:
    return hot_competitions(snapshot.read(DIM_TEAM))


def _find_hot_teams(snapshot: Snapshot) -> DataFrame | None:
    return hot_teams(star.matches(snapshot))


def _read_leagues(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(DIM_LEAGUE)


REPORTS: dict[str, Report] = {
    "home_away_performance": _make_match_report(teams.home_away_performance),
    "team_weak_points": _make_match_report(teams.weak_points, _find_hot_competitions),
    "team_season_trend": _make_match_report(teams.season_trend, _find_hot_teams),
    "team_streaks": _make_match_report(teams.streaks, _find_hot_teams),
    "league_table": _make_match_report(teams.league_table, _find_hot_competitions),
    "league_table_by_week": _make_match_report(
        teams.league_table_by_week, _find_hot_competitions
    ),
    "average_goals": _make_match_report(matches.average_goals),
    "top_matchups": _make_match_report(matches.top_matchups),
    "home_away_goals": _make_match_report(matches.home_away_goals),
    "goals_rollup": _make_match_report(matches.goals_rollup, _read_leagues),
    "head_to_head": _make_match_report(matches.head_to_head, _read_leagues),
    "top_scorers": _make_player_report(players.top_scorers),
    "goals_per_appearance": _make_player_report(players.goals_per_appearance),
    "sale_candidates": _make_player_report(players.sale_candidates),
    "player_of_season": _make_player_report(players.player_of_season),
    "latest_runs": _make_run_report(runs.latest_runs),
    "run_outages": _make_run_report(runs.outages),
    "missed_runs": _make_run_report(runs.missed_runs),
}

# Views of the stored data, including keys, for manually verifying a load.
SPOT_CHECKS: dict[str, Report] = {
    "match_facts": _make_match_report(matches.preview),
    "player_facts": _make_player_report(matches.preview),
    "streamed_matches": match_fact_totals,
}


def team_history(snapshot: Snapshot, competition_id: int, team: str) -> DataFrame:
    """Return a team's versions, oldest first, or one row if history tracking has not started."""
    team_filter = (F.col("competition_id") == competition_id) & (F.col("team") == team)
    versions = snapshot.read(DIM_TEAM).filter(team_filter)
    return versions.orderBy(
        "valid_from" if snapshot.exists(DIM_TEAM_HISTORY) else "team_key"
    )
