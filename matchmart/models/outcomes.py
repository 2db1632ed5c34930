"""Predict win, draw and loss probabilities from both teams' pre-match form."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart import league
from matchmart.operators.lookups import lookup
from matchmart.sources.scratch import ensure_parquet_scan, materialize
from matchmart.tables import FIXTURE, TEAM

OUTCOMES = ("home", "draw", "away")

# Clip goal margins, since an extreme win is barely more informative than a clear one.
MAX_MARGIN = 4
# Smooth form with a prior of this many draws, so that early results do not dominate it.
PRIOR_MATCHES = 6

_FORM_COLUMNS = ("home_form", "away_form")


def with_form(matches: DataFrame) -> DataFrame:
    """Return dated matches with their outcome as ``label`` and each side's pre-match form.

    Form is a team's smoothed mean goal margin in the competition. It uses only earlier days, to
    avoid target leakage.
    """
    results = matches.select("match_id", *FIXTURE, "home_goals", "away_goals")
    dated_matches = ensure_parquet_scan(results.filter("match_date IS NOT NULL"))
    margin = f"greatest(-{MAX_MARGIN}, least({MAX_MARGIN}, scored - conceded))"
    daily_totals = (
        league.match_sides(dated_matches)
        .groupBy(*TEAM, "match_date")
        .agg(F.count("*").alias("played"), F.expr(f"sum({margin}) AS margin"))
    )
    team_window = Window.partitionBy(*TEAM).orderBy("match_date")
    preceding = team_window.rowsBetween(Window.unboundedPreceding, -1)
    form = F.sum("margin").over(preceding) / (
        F.sum("played").over(preceding) + PRIOR_MATCHES
    )
    team_form = daily_totals.select(
        *TEAM, "match_date", F.coalesce(form, F.lit(0.0)).alias("form")
    )
    for venue in league.VENUES:
        join_keys = {**league.team_join_keys(venue), "match_date": "match_date"}
        dated_matches = lookup(dated_matches, team_form, join_keys, prefix=f"{venue}_")
    label = "1 - sign(home_goals - away_goals) AS label"
    return dated_matches.selectExpr(
        "match_id", "competition_id", "match_date", label, *_FORM_COLUMNS
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a multinomial logistic regression to ``with_form`` output and save it to a new directory.

    The intercepts capture home advantage. One synthetic match per outcome between sides of equal
    form ensures all three classes are present, and makes them equally likely for empty input.
    """
    synthetic_rows = examples.sparkSession.range(len(OUTCOMES)).selectExpr(
        "double(id)", "0D", "0D"
    )
    weighted = (
        examples.select("label", *_FORM_COLUMNS)
        .union(synthetic_rows)
        .groupBy("label", *_FORM_COLUMNS)
        .count()
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="count", regParam=1e-4, tol=1e-5
    )
    estimator.fit(_with_features(materialize(weighted))).save(model_path)


def predict(examples: DataFrame, model_path: str) -> DataFrame:
    """Score ``with_form`` output with a saved model and include the actual ``outcome``."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(examples)
    )
    probabilities = vector_to_array(F.col("probability"))
    return scored.select(
        "match_id",
        "competition_id",
        F.lit(list(OUTCOMES))[F.col("label").cast("int")].alias("outcome"),
        *(
            probabilities[index].alias(f"p_{name}")
            for index, name in enumerate(OUTCOMES)
        ),
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*_FORM_COLUMNS)))
