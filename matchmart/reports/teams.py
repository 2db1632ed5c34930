"""Team reports: standings, home and away records, weak points, form and streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.dates import week_end
from matchmart.league import COMPETITION, VENUES, match_sides
from matchmart.operators.groups import (
    add_window_columns,
    rank_descending,
    enable_shuffle_reuse,
)
from matchmart.operators.lookups import lookup
from matchmart.operators.sizing import is_large, spread
from matchmart.tables import TEAM

# Number of salt buckets for joining teams to their competition's week list on large inputs.
_CALENDAR_COPIES = 16

_RESULT_CONDITIONS = {
    "wins": "scored > conceded",
    "draws": "scored = conceded",
    "losses": "scored < conceded",
}
_STREAK_CONDITIONS = {
    "winning": "scored > conceded",
    "unbeaten": "scored >= conceded",
    "losing": "scored < conceded",
    "goalless": "scored = 0",
}


def team_records(matches: DataFrame) -> DataFrame:
    """Compute the standings stats, excluding position, for each team that has played a match."""
    return (
        match_sides(matches)
        .groupBy(*TEAM)
        .agg(
            F.expr("count(*) AS pld"),
            *(
                F.expr(f"count_if({condition}) AS {result[0]}")
                for result, condition in _RESULT_CONDITIONS.items()
            ),
            F.expr("sum(scored) AS gf"),
            F.expr("sum(conceded) AS ga"),
            F.expr("sum(scored) - sum(conceded) AS gd"),
            F.expr("sum(points) AS pts"),
        )
    )


def league_table(matches: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Rank each competition's teams by points, goal difference, goals scored and name.

    For the standings as of a given date, pass only the matches up to that date.
    """
    records = team_records(matches)
    ranked = add_window_columns(
        records, COMPETITION, _standings_order(), hot_keys, position="pos"
    )
    return ranked.select(*TEAM, "pos", *records.drop(*TEAM).columns)


def league_table_by_week(matches: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Compute the standings after each match week, including teams with no match that week."""
    measures = {"pld": "1", "pts": "points", "gf": "scored", "gd": "scored - conceded"}
    team_matches = _get_dated_team_matches(matches).withColumn(
        "played", week_end(F.col("match_date"))
    )
    weekly_totals = enable_shuffle_reuse(
        spread(
            team_matches.select(*TEAM, "played", "points", "scored", "conceded"),
            [*TEAM, "played"],
        )
        .groupBy(*TEAM, "played")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())),
        measures,
    )
    # The array size is bounded by the number of calendar weeks, regardless of the team count.
    weeks = weekly_totals.groupBy(*COMPETITION).agg(
        F.expr("sort_array(collect_set(played)) AS weeks")
    )
    team_window = Window.partitionBy(*TEAM).orderBy("played")
    cumulative_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {name: F.sum(name).over(cumulative_window) for name in measures}
    next_played = F.lead("played").over(team_window)
    totals = spread(weekly_totals, TEAM).withColumns(
        {"next_played": next_played, **running_sums}
    )
    num_salts = _CALENDAR_COPIES if is_large(matches) else 1
    weeks = weeks.selectExpr("*", f"explode(sequence(0, {num_salts - 1})) AS copy")
    totals = totals.selectExpr("*", f"pmod(hash(team), {num_salts}) AS copy")
    # Forward-fill each team's totals until the next week in which it plays.
    start_index = "array_position(weeks, played)"
    stop_index = "coalesce(array_position(weeks, next_played), size(weeks) + 1)"
    standings = lookup(
        totals, weeks, [*COMPETITION, "copy"], match_nulls=True
    ).selectExpr(
        *TEAM,
        f"explode(slice(weeks, {start_index}, {stop_index} - {start_index})) AS week_end",
        *measures,
    )
    week_keys = [*COMPETITION, "week_end"]
    standings = spread(standings, week_keys) if hot_keys is None else standings
    ranked = add_window_columns(
        standings, week_keys, _standings_order(), hot_keys, position="pos"
    )
    return ranked.select(*COMPETITION, "week_end", "team", "pos", *measures)


def home_away_performance(matches: DataFrame) -> DataFrame:
    """Return each team's results and points per match by venue, with the home-away difference."""
    count_exprs = [
        f"count_if(venue = '{venue}' AND {condition}) AS {venue}_{result}"
        for venue in VENUES
        for result, condition in _RESULT_CONDITIONS.items()
    ]
    rate_exprs = [
        f"avg(points) FILTER (WHERE venue = '{venue}') AS {venue}_ppm"
        for venue in VENUES
    ]
    records = (
        match_sides(matches).groupBy(*TEAM).agg(*map(F.expr, count_exprs + rate_exprs))
    )
    return records.withColumn("gap", F.expr("home_ppm - away_ppm"))


def weak_points(matches: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Return each team's goals conceded and win/loss ratio.

    ``weak_rank`` is 1 for the team that concedes the most per match in its competition.
    """
    records = team_records(matches).selectExpr(
        *TEAM,
        "pld AS matches",
        "w AS wins",
        "l AS losses",
        "ga AS conceded",
        "ga / pld AS conceded_per_match",
        "try_divide(w, l) AS win_loss_ratio",
    )
    return rank_descending(
        records, COMPETITION, "conceded_per_match", "weak_rank", hot_keys
    )


def season_trend(
    matches: DataFrame, hot_keys: DataFrame | None, form_matches: int = 5
) -> DataFrame:
    """Return one row per team and dated match, with running totals and recent form."""
    preceding_rows = form_matches - 1
    trend = add_window_columns(
        _get_dated_team_matches(matches),
        TEAM,
        _match_order(),
        hot_keys,
        position="match_no",
        running={
            "running_points": F.col("points"),
            "running_gd": F.expr("scored - conceded"),
        },
        nearby=lambda window: {
            "form_points": F.sum("points").over(window.rowsBetween(-preceding_rows, 0))
        },
        reach=preceding_rows,
    )
    measures = ("match_no", "points", "running_points", "running_gd", "form_points")
    return trend.select("match_id", "venue", *TEAM, "match_date", *measures)


def streaks(matches: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Return each team's longest winning, unbeaten, losing and goalless streaks in dated matches.

    A streak's length is the current match number minus that of the last match that broke it.
    """
    numbered = add_window_columns(
        _get_dated_team_matches(matches),
        TEAM,
        _match_order(),
        hot_keys,
        position="match_no",
    )
    break_exprs = {
        name: F.expr(f"IF({condition}, 0, match_no)")
        for name, condition in _STREAK_CONDITIONS.items()
    }
    last_breaks = add_window_columns(
        numbered, TEAM, _match_order(), hot_keys, highest=break_exprs
    )
    return last_breaks.groupBy(*TEAM).agg(
        *(
            F.expr(f"max(match_no - {name}) AS longest_{name}")
            for name in _STREAK_CONDITIONS
        )
    )


def season_over_season(
    matches: DataFrame, competitions: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Compare each club's points per match in a league with the immediately preceding season."""
    # The seasons table is manually maintained and small enough for an unpartitioned window.
    previous_season_start = F.lag("start_date").over(Window.orderBy("start_date"))
    calendar = seasons.withColumn("season_before", previous_season_start)
    competition_seasons = lookup(competitions, calendar, ["season_name"])
    club_keys = ("league_name", "team")
    season_stats = (
        lookup(team_records(matches), competition_seasons, COMPETITION)
        .groupBy(*club_keys, "season_name", "start_date", "season_before")
        .agg(F.expr("sum(pld) AS matches"), F.expr("sum(pts) / sum(pld) AS ppm"))
    )
    club_window = Window.partitionBy(*club_keys).orderBy("start_date")
    is_consecutive = F.lag("start_date").over(club_window) == F.col("season_before")
    with_previous_ppm = season_stats.withColumn(
        "previous_ppm", F.when(is_consecutive, F.lag("ppm").over(club_window))
    )
    return with_previous_ppm.selectExpr(
        *club_keys,
        "season_name",
        "matches",
        "ppm",
        "previous_ppm",
        "ppm - previous_ppm AS ppm_change",
    )


def _get_dated_team_matches(matches: DataFrame) -> DataFrame:
    team_matches = match_sides(matches.filter("match_date IS NOT NULL"))
    return team_matches.select(
        *TEAM, "match_date", "match_id", "venue", "scored", "conceded", "points"
    )


def _match_order() -> list:
    """Return the match sort order: date, then ID, then home row first if a team plays itself."""
    return ["match_date", "match_id", F.desc("venue")]


def _standings_order() -> list:
    return [F.desc("pts"), F.desc("gd"), F.desc("gf"), "team"]
