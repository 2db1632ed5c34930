"""Predict a player's position group from numeric features when the position text is unusable."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import league
from matchmart.sources.scratch import cached

POSITION_GROUPS = ("Goalkeeper", "Defender", "Midfielder", "Forward")
DEFAULT_GROUP = "Midfielder"
# Minimum fraction of the training rows in each leaf of the tree.
MIN_LEAF_SHARE = 0.001

_GAMES_EXPR = "greatest(double(appearances) + substitutions, 0)"
# Rates are smoothed with a prior of a few games at a typical rate.
_FEATURE_EXPRS = (
    "double(jersey_no)",
    _GAMES_EXPR,
    f"(goals + 0.3D) / ({_GAMES_EXPR} + 3)",
    f"(double(yellow_cards) + red_cards + 0.3D) / ({_GAMES_EXPR} + 3)",
    f"(substitutions + 0.6D) / ({_GAMES_EXPR} + 3)",
    "double(penalties > 0)",
)


def with_label(player_stats: DataFrame) -> DataFrame:
    """Clean player rows and add a ``label`` where the position text exactly matches a group."""
    position = F.col("position_name")
    label = F.when(position.isin(*POSITION_GROUPS), position)
    return league.clean_players(player_stats).withColumn("label", label)


def train(players: DataFrame, model_path: str) -> None:
    """Fit a decision tree to the labelled rows from ``with_label`` and save it to a new directory.

    Identical rows are deduplicated and weighted by their count. One synthetic row lets training
    succeed on empty input, in which case the tree predicts the default group.
    """
    feature_names = [f"feature_{index}" for index in range(len(_FEATURE_EXPRS))]
    examples = players.filter("label IS NOT NULL").selectExpr("label", *_FEATURE_EXPRS)
    synthetic_row = players.sparkSession.range(1).select(
        F.lit(DEFAULT_GROUP), *(F.lit(0.0) for _ in feature_names)
    )
    weighted = (
        examples.union(synthetic_row)
        .toDF("label", *feature_names)
        .groupBy("label", *feature_names)
        .count()
    )
    target = (F.array_position(F.lit(list(POSITION_GROUPS)), F.col("label")) - 1).cast(
        "double"
    )
    target_metadata = {"ml_attr": {"type": "nominal", "vals": list(POSITION_GROUPS)}}
    training_df = weighted.select(
        target.alias("target", metadata=target_metadata),
        array_to_vector(F.array(*feature_names)).alias("features"),
        "count",
    )
    estimator = DecisionTreeClassifier(
        labelCol="target",
        weightCol="count",
        impurity="entropy",
        maxDepth=7,
        maxBins=64,
        minWeightFractionPerNode=MIN_LEAF_SHARE,
        seed=1,
    )
    with cached(training_df) as cached_df:
        estimator.fit(cached_df).save(model_path)


def predict(players: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_group`` to cleaned player rows using a saved model."""
    features = array_to_vector(F.array(*map(F.expr, _FEATURE_EXPRS)))
    model = DecisionTreeClassificationModel.load(model_path)
    group = F.lit(list(POSITION_GROUPS))[F.col("prediction").cast("int")]
    scored = model.transform(players.withColumn("features", features))
    return scored.select(*players.columns, group.alias("predicted_group"))
