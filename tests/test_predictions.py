"""Evaluate the trained models on held-out data."""

from datetime import date

import numpy as np
import pytest

from matchmart import league, tables
from matchmart.models import outcomes, positions, profiles, queries
from matchmart.sources.delivered import SourceReader
from tests.support import make_df, values

MATCHES_SCHEMA = (
    "match_id bigint, competition_id bigint, match_date date, "
    "home_team string, away_team string, home_goals int, away_goals int"
)


def test_outcome_model_beats_historical_frequency_baseline(spark, medium_folder):
    predictions = (
        queries.match_outcome_model(spark, medium_folder).toArrow().to_pandas()
    )
    probabilities = predictions[
        [f"p_{outcome}" for outcome in outcomes.OUTCOMES]
    ].to_numpy()
    assert probabilities.min() > 0
    assert probabilities.sum(axis=1) == pytest.approx(1)

    reader = SourceReader(spark, medium_folder)
    matches = league.valid_matches(reader.match_results, reader.standings).dropna(
        subset="match_date"
    )
    matches = matches.toArrow().to_pandas().set_index("match_id")
    labels = 1 - np.sign(matches.home_goals - matches.away_goals)
    is_test = matches.match_date >= queries.DEFAULT_CUTOFF
    assert sorted(predictions.match_id) == sorted(matches.index[is_test])
    test_labels = labels[predictions.match_id].to_numpy()
    assert list(predictions.outcome) == [
        outcomes.OUTCOMES[label] for label in test_labels
    ]

    class_priors = np.bincount(labels[~is_test]) / (~is_test).sum()
    log_loss = -np.log(probabilities[np.arange(len(probabilities)), test_labels]).mean()
    assert log_loss < 0.99 * -np.log(class_priors[test_labels]).mean()


def test_form_excludes_same_day_and_future_matches(spark):
    def compute_home_form(*scores):
        match_dates = [date(2024, 5, day) for day in (1, 8, 8, 15)]
        rows = [
            (n, 1, match_dates[n], "Alder", "Birch", *score)
            for n, score in enumerate(scores)
        ]
        return values(
            outcomes.with_form(make_df(spark, MATCHES_SCHEMA, rows)),
            "match_id",
            "home_form",
        )

    winning = compute_home_form((2, 0), (9, 0), (1, 0), (3, 0))
    losing = compute_home_form((2, 0), (0, 9), (0, 1), (0, 3))
    assert winning[:3] == losing[:3] == [(0, 0), (1, 2 / 7), (2, 2 / 7)]
    assert winning[3] > losing[3]


def test_position_model_beats_majority_class_baseline(spark, medium_folder):
    predictions = (
        queries.position_group_model(spark, medium_folder).toArrow().to_pandas()
    )
    assert set(predictions.predicted_group) == set(positions.POSITION_GROUPS)
    assert (
        predictions.label.notna()
        == predictions.position_name.isin(positions.POSITION_GROUPS)
    ).all()
    labelled = predictions.dropna(subset="label")
    accuracy = (labelled.label == labelled.predicted_group).mean()
    assert accuracy > labelled.label.value_counts(normalize=True).max() + 0.1


def test_profile_clusters_are_compact_and_assign_players_to_nearest_centroid(
    spark, medium_folder
):
    players = (
        queries.player_profile_clusters(spark, medium_folder).toArrow().to_pandas()
    )
    rates = players[["goal_rate", "card_rate", "sub_rate"]]
    assert players.groupby(list(rates)).profile.nunique().max() == 1
    centroids = rates.groupby(players.profile).mean()
    assert list(centroids.index) == list(range(profiles.NUM_PROFILES))
    squared_distances = ((rates.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == players.profile).mean() >= 0.95
    inertia = squared_distances[np.arange(len(players)), players.profile].sum()
    assert inertia <= ((rates - rates.mean()) ** 2).to_numpy().sum() / 2


@pytest.mark.parametrize("triples", [1, 2, 4, 5, 6, 1408])
def test_few_or_near_identical_rates_get_distinct_profiles(spark, triples):
    totals = [(n // 64, n // 8 % 8, n % 8) for n in range(triples)] * 2
    rows = [
        (
            1,
            "A",
            "1",
            f"P{n}",
            None,
            str(1000 - subs),
            str(subs),
            str(goals),
            "",
            str(cards),
            "",
        )
        for n, (goals, cards, subs) in enumerate(totals)
    ]
    profiles_df = profiles.assign_profiles(
        profiles.player_rates(make_df(spark, tables.PLAYER_STATS, rows))
    )
    actual = values(profiles_df, "profile", "goal_rate", "card_rate", "sub_rate")
    assert len(actual) == 2 * len(set(actual)) == len(rows)
    assert {row[0] for row in actual} == set(range(min(triples, profiles.NUM_PROFILES)))


def test_duplicate_training_rows_are_weighted_by_count(spark, tmp_path):
    rows = [
        (1, "A", str(n), "Ann", group, *"500000")
        for n, group in enumerate(positions.POSITION_GROUPS)
    ]
    players_df = positions.with_label(make_df(spark, tables.PLAYER_STATS, rows * 300))
    positions.train(players_df, str(tmp_path / "model"))
    predictions_df = positions.predict(players_df, str(tmp_path / "model"))
    assert predictions_df.where("predicted_group <> label").isEmpty()
