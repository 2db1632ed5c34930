"""Helpers for match scores in ``home:away`` format, with one or two ASCII digits per side."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCORE_PATTERN = r"\A[0-9]{1,2}:[0-9]{1,2}\z"

POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1


def is_score(text: Column) -> Column:
    """Check whether the entire string is a valid score. Null input returns false."""
    return text.isNotNull() & text.rlike(_SCORE_PATTERN)


def split_score(score: Column) -> dict[str, Column]:
    """Split a score already validated by ``is_score`` into ``home_goals`` and ``away_goals``."""
    return {
        "home_goals": F.substring_index(score, ":", 1).try_cast("int"),
        "away_goals": F.substring_index(score, ":", -1).try_cast("int"),
    }


def parse_score(text: Column) -> Column:
    """Normalize a score by removing leading zeros, returning null if it is invalid."""
    goals = (side.cast("string") for side in split_score(text).values())
    return F.when(is_score(text), F.concat_ws(":", *goals))


def points(wins: Column, draws: Column) -> Column:
    """Calculate league points from win and draw counts."""
    return wins * POINTS_FOR_WIN + draws * POINTS_FOR_DRAW


def match_points(scored: Column, conceded: Column) -> Column:
    """Calculate the league points a team earns from a match."""
    return points((scored > conceded).cast("int"), (scored == conceded).cast("int"))
