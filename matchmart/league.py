"""Validation rules for team, match and player source rows, shared by loads and reports.

Name matching is exact: it is sensitive to case, whitespace and accents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.numbers import clean_int
from matchmart.functions.scores import is_score, match_points, split_score
from matchmart.operators.checks import union_all
from matchmart.operators.groups import get_max_row_per_key, find_hot_keys
from matchmart.operators.lookups import lookup, lookup_via_map, only_in
from matchmart.tables import STANDINGS_STATS, PLAYER_NUMERIC_COLUMNS, TEAM

COMPETITION = ("competition_id",)
VENUES = ("home", "away")

# If a team has several standings rows, the highest by these columns is treated as the latest.
_LATEST_STANDINGS_ORDER = ("pld", "pts", "pos", "w", "d", "l", "gf", "ga", "gd")


def team_join_keys(venue: str) -> dict[str, str]:
    """Return the join key mapping from a match's home or away side to a teams table."""
    return {"competition_id": "competition_id", f"{venue}_team": "team"}


def competition_seasons(competitions: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return competitions whose season is in ``seasons``, adding the season's ``start_date``."""
    return lookup_via_map(competitions, seasons, "season_name", "start_date")


def fill_missing_seasons(
    competitions: DataFrame, seasons: DataFrame, drops: DataFrame
) -> DataFrame:
    """Fill missing or unknown seasons with the latest one started by the first drop date."""
    first_drops = drops.groupBy(*COMPETITION).agg(
        F.min("drop_date").alias("first_drop")
    )
    calendar = seasons.agg(
        F.collect_list(F.struct("start_date", "season_name"))
    ).scalar()
    joined = lookup(competitions, first_drops, COMPETITION, "left").withColumn(
        "calendar", calendar
    )
    season_sql = """IF(array_contains(calendar.season_name, season_name), season_name, coalesce(
        array_max(filter(calendar, s -> s.start_date <= first_drop)).season_name, season_name))"""
    return joined.withColumn("season_name", F.expr(season_sql)).select(
        *competitions.columns
    )


def distinct_teams(standings: DataFrame) -> DataFrame:
    """Return the distinct non-null teams in the standings."""
    return standings.filter("team IS NOT NULL").select(*TEAM).distinct()


def latest_standings(standings: DataFrame) -> DataFrame:
    """Return the latest standings row for each non-null team."""
    team_stats = standings.filter("team IS NOT NULL").selectExpr(
        *TEAM, *STANDINGS_STATS
    )
    return get_max_row_per_key(team_stats, TEAM, _LATEST_STANDINGS_ORDER)


def team_mentions(match_results: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Return one row per team reference, with its ``team_role``: home, away or player."""
    unpivot_sql = "stack(2, 'home', home_team, 'away', away_team) AS (team_role, team)"
    return union_all(
        [
            match_results.selectExpr("competition_id", unpivot_sql),
            player_stats.selectExpr("competition_id", "'player' AS team_role", "team"),
        ]
    )


def clean_players(player_stats: DataFrame) -> DataFrame:
    """Parse the seven numeric player columns as integers. Unparseable strings become 0."""
    dtypes = dict(player_stats.dtypes)
    string_columns = (
        name for name in PLAYER_NUMERIC_COLUMNS if dtypes.get(name) == "string"
    )
    return player_stats.withColumns(
        {name: clean_int(F.col(name)) for name in string_columns}
    )


def scored_results(match_results: DataFrame) -> DataFrame:
    """Return results with a valid score, parsed into ``home_goals`` and ``away_goals``."""
    score = F.col("score")
    return match_results.filter(is_score(score)).withColumns(split_score(score))


def valid_matches(match_results: DataFrame, standings: DataFrame) -> DataFrame:
    """Return scored results with both teams in the competition's standings. Keeps duplicates."""
    teams = distinct_teams(standings)
    with_valid_home = only_in(
        scored_results(match_results), teams, team_join_keys("home")
    )
    return only_in(with_valid_home, teams, team_join_keys("away"))


def complete_players(player_stats: DataFrame) -> DataFrame:
    """Return cleaned player rows with a non-null name and position. Keeps duplicates."""
    return clean_players(
        player_stats.filter("player IS NOT NULL AND position_name IS NOT NULL")
    )


def valid_players(player_stats: DataFrame, standings: DataFrame) -> DataFrame:
    """Return complete player rows whose team is in their competition's standings."""
    return only_in(complete_players(player_stats), distinct_teams(standings), TEAM)


def match_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match into one row per side, with venue, team, scored, conceded and points."""
    sides = matches.selectExpr(
        "*",
        """stack(2, 'home', home_team, home_goals, away_goals,
                    'away', away_team, away_goals, home_goals)
           AS (venue, team, scored, conceded)""",
    )
    return sides.withColumn("points", match_points(F.col("scored"), F.col("conceded")))


def hot_competitions(df: DataFrame) -> DataFrame | None:
    """Find skewed competition keys that have too many rows for one task."""
    return find_hot_keys(df, COMPETITION)


def hot_teams(match_results: DataFrame) -> DataFrame | None:
    """Find skewed team keys that have too many results for one task."""
    sides = match_results.selectExpr(
        "competition_id", "stack(2, home_team, away_team) AS team"
    )
    return find_hot_keys(sides, TEAM)
