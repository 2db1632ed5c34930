"""Match reports: goals and results by competition, matchup and venue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.league import COMPETITION, VENUES, match_sides
from matchmart.operators.groups import top_n_per_group
from matchmart.operators.lookups import lookup
from matchmart.tables import TEAM

_MATCH_COUNT_EXPR = "count(*) AS matches"
_TOTAL_GOALS_EXPR = "sum(home_goals + away_goals) AS goals"
_GOALS_PER_MATCH_EXPR = "goals / matches AS goals_per_match"


def result_count_exprs() -> list[Column]:
    """Return aggregate expressions that count matches, home wins, draws and away wins."""
    return [
        F.expr(_MATCH_COUNT_EXPR),
        F.expr("count_if(home_goals > away_goals) AS home_wins"),
        F.expr("count_if(home_goals = away_goals) AS draws"),
        F.expr("count_if(home_goals < away_goals) AS away_wins"),
    ]


def preview(fact: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first rows of a fact table, sorted by all columns for a deterministic result."""
    return fact.orderBy(*fact.columns).limit(rows)


def average_goals(matches: DataFrame) -> DataFrame:
    totals = matches.groupBy(*COMPETITION).agg(
        F.expr(_MATCH_COUNT_EXPR), F.expr(_TOTAL_GOALS_EXPR)
    )
    return totals.selectExpr("*", _GOALS_PER_MATCH_EXPR)


def top_matchups(
    matches: DataFrame, limit: int = 10, both_legs: bool = True
) -> DataFrame:
    """Return the highest-scoring matchups in each competition.

    If ``both_legs`` is false, each leg is counted separately and ``team_a`` is the home team.
    """
    team_cols = ("home_team", "away_team")
    team_a, team_b = (
        (F.least(*team_cols), F.greatest(*team_cols))
        if both_legs
        else map(F.col, team_cols)
    )
    matchups = matches.groupBy(
        *COMPETITION, team_a.alias("team_a"), team_b.alias("team_b")
    ).agg(F.expr(_MATCH_COUNT_EXPR), F.expr(_TOTAL_GOALS_EXPR))
    order_by = [F.desc("goals"), "team_a", "team_b"]
    return top_n_per_group(matchups, COMPETITION, order_by, limit, "place")


def home_away_goals(matches: DataFrame) -> DataFrame:
    """Return home and away goals per team, with a total row for each competition."""
    goals_by_venue = (
        match_sides(matches)
        .groupBy(*TEAM)
        .agg(
            *(
                F.expr(f"sum(IF(venue = '{venue}', scored, 0)) AS {venue}")
                for venue in VENUES
            )
        )
    )
    return goals_by_venue.groupingSets([TEAM, COMPETITION], *TEAM).agg(
        F.expr("grouping(team) = 1 AS is_total"),
        F.expr("sum(home) AS home_goals"),
        F.expr("sum(away) AS away_goals"),
        F.expr("sum(home) - sum(away) AS difference"),
    )


def goals_rollup(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Aggregate results and goals by country and season, with both subtotals and a grand total."""
    totals = matches.groupBy(*COMPETITION).agg(
        *result_count_exprs(), F.expr(_TOTAL_GOALS_EXPR)
    )
    measures = totals.drop(*COMPETITION).columns
    grain_expr = (
        "array('country_season', 'country', 'season', 'all')[grouping_id()] AS grain"
    )
    cube = (
        lookup(totals, competitions, COMPETITION)
        .cube("country", "season_name")
        .agg(F.expr(grain_expr), *(F.sum(name).alias(name) for name in measures))
    )
    return cube.selectExpr(
        "grain", "country", "season_name", *measures, _GOALS_PER_MATCH_EXPR
    )


def head_to_head(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Return the head-to-head record of each pair of opponents in a league, across all seasons."""
    normalized_pairs = matches.filter("home_team <> away_team").selectExpr(
        *COMPETITION,
        "match_date",
        "least(home_team, away_team) AS team_a",
        "greatest(home_team, away_team) AS team_b",
        "IF(home_team < away_team, home_goals, away_goals) AS a",
        "IF(home_team < away_team, away_goals, home_goals) AS b",
    )
    return (
        lookup(normalized_pairs, competitions, COMPETITION)
        .groupBy("league_name", "team_a", "team_b")
        .agg(
            F.expr(_MATCH_COUNT_EXPR),
            F.expr("count_if(a > b) AS a_wins"),
            F.expr("count_if(a = b) AS draws"),
            F.expr("count_if(a < b) AS b_wins"),
            F.expr("sum(a) AS a_goals"),
            F.expr("sum(b) AS b_goals"),
            F.expr("max(match_date) AS last_met"),
        )
    )
