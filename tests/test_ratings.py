"""Compare team ratings with brute-force references for each distributed execution strategy."""

from collections import Counter, defaultdict
from datetime import date
from itertools import groupby, permutations

import numpy as np
import pytest

from matchmart import league
from matchmart.models import attack_defence, colley, elo, queries, schedule
from matchmart.operators import linear
from matchmart.session import MAX_GROUP_ROWS
from tests.support import make_df

MATCHES_SCHEMA = (
    "competition_id bigint, match_date date, home_team string, away_team string, "
    "home_goals int, away_goals int"
)


def replayed_elo(matches):
    dated_matches = sorted(
        (m for m in matches if m.match_date), key=lambda m: m.match_date
    )
    ratings = defaultdict(lambda: 1500.0)
    for _, daily_matches in groupby(dated_matches, lambda m: m.match_date):
        prior_ratings = ratings.copy()
        for m in daily_matches:
            expected = 1 / (
                1
                + 10
                ** ((prior_ratings[m.away_team] - prior_ratings[m.home_team]) / 400)
            )
            score = (
                1
                if m.home_goals > m.away_goals
                else 0.5 if m.home_goals == m.away_goals else 0
            )
            ratings[m.home_team] += 20 * (score - expected)
            ratings[m.away_team] -= 20 * (score - expected)
    return {
        team: (played, ratings[team])
        for team, played in appearances(dated_matches).items()
    }


def solved_ratings(matches):
    played = appearances(matches)
    teams = list(played)
    match_counts, win_counts = np.zeros((2, len(teams), len(teams)))
    for m in matches:
        home = teams.index(m.home_team)
        away = teams.index(m.away_team)
        match_counts[[home, away], [away, home]] += 1
        win_counts[home, away] += m.home_goals > m.away_goals
        win_counts[away, home] += m.home_goals < m.away_goals
    games = match_counts.sum(axis=1)
    wins = win_counts.sum(axis=1)
    losses = win_counts.sum(axis=0)
    ratings = np.linalg.solve(
        np.diag(2 + games) - match_counts, 1 + (wins - losses) / 2
    )
    metrics = np.column_stack(
        [games, wins, losses, ratings, match_counts @ ratings / games]
    )
    return dict(zip(teams, map(tuple, metrics), strict=True))


def fitted_factors(matches):
    played = appearances(matches)
    teams, num_teams = list(played), len(played)
    design = np.zeros((2 * len(matches), 2 * num_teams + 1))
    goals = np.array([(m.home_goals, m.away_goals) for m in matches]).ravel()
    for i, m in enumerate(matches):
        home = teams.index(m.home_team)
        away = teams.index(m.away_team)
        design[2 * i, [home, num_teams + away, -1]] = 1
        design[2 * i + 1, [away, num_teams + home]] = 1
    log_factors = np.zeros(2 * num_teams + 1)
    while (
        np.abs(
            gradient := design.T @ (np.exp(design @ log_factors) - goals) + log_factors
        ).max()
        > 1e-10
    ):
        hessian = design.T * np.exp(design @ log_factors) @ design + np.eye(
            len(log_factors)
        )
        step = np.linalg.solve(hessian, gradient)
        log_factors -= step / max(1, 4 * np.abs(step).max())
    factors = np.exp(log_factors)
    return {
        team: (played[team], *factors[[n, num_teams + n, -1]])
        for n, team in enumerate(teams)
    }


def appearances(matches):
    return Counter(team for m in matches for team in (m.home_team, m.away_team))


def assert_ratings_match_reference(ratings_df, matches, brute_force):
    matches_by_competition = defaultdict(list)
    for match in matches.filter("home_team <> away_team").collect():
        matches_by_competition[match.competition_id].append(match)
    expected = {
        (competition_id, team): pytest.approx(metrics, rel=1e-8)
        for competition_id, competition_matches in matches_by_competition.items()
        for team, metrics in brute_force(competition_matches).items()
    }
    rows = ratings_df.collect()
    assert len(rows) == len(expected) > 0
    assert {row[:2]: row[2:] for row in rows} == expected


parametrize_rating_models = pytest.mark.parametrize(
    ("module", "name", "brute_force"),
    [
        pytest.param(elo, "elo_ratings", replayed_elo, id="elo"),
        pytest.param(
            colley, "opponent_adjusted_ratings", solved_ratings, id="adjusted"
        ),
        pytest.param(
            attack_defence, "attack_defence_model", fitted_factors, id="goals"
        ),
    ],
)


def create_round_robin_matches(spark, team_groups):
    """Build matches within each team group for competition 1, plus one match for competition 2."""
    pairs = [pair for group in team_groups for pair in permutations(group, 2)][1:]
    rows = [
        (1, date(2024, 5, 1 + n % 3), *pair, n % 4, n % 3)
        for n, pair in enumerate(pairs)
    ]
    return make_df(
        spark, MATCHES_SCHEMA, [*rows, *rows[:2], (2, date(2024, 5, 1), "A", "B", 9, 0)]
    )


@parametrize_rating_models
def test_competition_exceeding_batch_size_is_rated_per_group(
    spark, monkeypatch, module, name, brute_force
):
    monkeypatch.setattr(schedule, "BATCH_ROWS", 8)
    monkeypatch.setattr(module, "_on_cluster", None)
    matches = create_round_robin_matches(spark, ["ABC", "DEF", "GH"])
    large_competitions_df = schedule.large_competitions(matches)
    assert large_competitions_df.collect() == [(1,)]
    ratings_df = getattr(module, name)(matches, large_competitions_df)
    assert_ratings_match_reference(ratings_df, matches, brute_force)


@parametrize_rating_models
def test_oversized_group_uses_distributed_rating(
    spark, configure, module, name, brute_force
):
    configure(MAX_GROUP_ROWS, 3)
    matches = create_round_robin_matches(
        spark, ["ABC"] if module is attack_defence else ["ABCD", "GH"]
    )
    ratings_df = getattr(module, name)(matches, league.hot_competitions(matches))
    assert_ratings_match_reference(ratings_df, matches, brute_force)


def test_both_solvers_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(linear, "STEPS_PER_UNKNOWN", 1)
    asymmetric_matrix = np.array([[1.0, 5.0], [-5.0, 1.0]])
    with pytest.raises(ArithmeticError, match="3 steps"):
        linear.solve_in_task(asymmetric_matrix.dot, np.ones(2), np.ones(2), 1e-9)
    entries = [(i, j, value) for (i, j), value in np.ndenumerate(asymmetric_matrix)]
    matrix_df = make_df(spark, "i bigint, j bigint, value double", entries)
    with pytest.raises(ArithmeticError, match="3 steps"):
        linear.solve_distributed(
            matrix_df, spark.range(2).selectExpr("id AS i", "1D AS target"), 1e-9
        )
