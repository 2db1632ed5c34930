"""Query entry points that run the models on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart import league
from matchmart.league import COMPETITION
from matchmart.models import (
    attack_defence,
    colley,
    elo,
    identity,
    outcomes,
    positions,
    profiles,
    schedule,
)
from matchmart.operators.lookups import lookup
from matchmart.sources.delivered import SourceReader
from matchmart.sources.scratch import materialize, new_output_path
from matchmart.tables import TEAM

# By default, predictive models train on data from before this date.
DEFAULT_CUTOFF = date(2024, 8, 1)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings by day, so that recent results against strong opponents weigh most."""
    return elo.elo_ratings(
        *_matches_and_hot_competitions(SourceReader(spark, data_dir))
    )


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by wins and losses, adjusted for an incomplete or unbalanced schedule."""
    return colley.opponent_adjusted_ratings(
        *_matches_and_hot_competitions(SourceReader(spark, data_dir))
    )


def attack_defence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's attack and defensive weakness, and each competition's home advantage."""
    return attack_defence.attack_defence_model(
        *_matches_and_hot_competitions(SourceReader(spark, data_dir))
    )


def playing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the match graph, within which teams can be compared."""
    reader = SourceReader(spark, data_dir)
    matches, hot_keys = _matches_and_hot_competitions(reader)
    return schedule.playing_groups(
        matches, league.distinct_teams(reader.standings), hot_keys
    )


def match_outcome_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on matches before the cutoff and predict outcome probabilities for the rest."""
    reader = SourceReader(spark, data_dir)
    model_path = new_output_path(spark, "match-outcome-model")
    matches = league.valid_matches(reader.match_results, reader.standings)
    examples = materialize(outcomes.with_form(matches))
    is_training = F.col("match_date") < cutoff
    outcomes.train(examples.filter(is_training), model_path)
    return outcomes.predict(examples.filter(~is_training), model_path)


def position_group_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on labelled rows from pre-cutoff seasons and predict position groups for the rest."""
    reader = SourceReader(spark, data_dir)
    model_path = new_output_path(spark, "position-group-model")
    seasons = league.competition_seasons(reader.competitions, reader.seasons)
    players = positions.with_label(lookup(reader.player_stats, seasons, COMPETITION))
    is_training = (F.col("start_date") < cutoff) & F.col("label").isNotNull()
    positions.train(players.filter(is_training), model_path)
    predictions = positions.predict(players.filter(~is_training), model_path)
    return predictions.select(
        *TEAM, "player", "position_name", "label", "predicted_group"
    )


def player_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the regular players of all leagues into five profiles for peer comparison."""
    rates = materialize(
        profiles.player_rates(SourceReader(spark, data_dir).player_stats)
    )
    return profiles.assign_profiles(rates)


def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve player rows to person ids across seasons, teams, jerseys and name spellings."""
    return _resolve_persons(SourceReader(spark, data_dir)).drop("start_date")


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each person's career statistics across seasons, teams and name spellings."""
    return identity.summarize_careers(_resolve_persons(SourceReader(spark, data_dir)))


def _resolve_persons(reader: SourceReader) -> DataFrame:
    return identity.resolve_persons(
        reader.player_stats, reader.competitions, reader.seasons
    )


def _matches_and_hot_competitions(
    reader: SourceReader,
) -> tuple[DataFrame, DataFrame | None]:
    results = reader.match_results
    return league.valid_matches(results, reader.standings), schedule.large_competitions(
        results
    )
