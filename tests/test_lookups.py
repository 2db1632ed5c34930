import pytest
from pyspark.sql import functions as F

from matchmart.operators.lookups import (
    attach_constant_key,
    lookup,
    lookup_via_map,
    not_in,
    only_in,
)
from tests.support import make_df, values


@pytest.fixture
def rows(spark):
    return make_df(
        spark, "name string, a int, b int", [("x", 1, 2), ("y", 3, 4), (None, 5, 6)]
    )


@pytest.fixture
def dimension(spark):
    return make_df(spark, "name string, key bigint", [("x", 10), (None, 20), ("z", 30)])


def test_null_safe_matching_is_opt_in(rows, dimension):
    assert values(lookup(rows, dimension, ["name"]), "a", "key") == [(1, 10)]
    assert values(lookup(rows, dimension, ["name"], match_nulls=True), "key") == [
        (10,),
        (20,),
    ]
    assert values(only_in(rows, dimension, ["name"]), "a") == [(1,)]
    assert values(not_in(rows, dimension, ["name"]), "a") == [(3,), (5,)]


def test_lookup_supports_role_playing_dimensions(spark, dimension):
    games_df = make_df(spark, "home string, away string", [("x", "z"), ("z", "q")])
    for role in ("home", "away"):
        games_df = lookup(
            games_df, dimension, {role: "name"}, "left", prefix=f"{role}_"
        )
    assert values(games_df, "home_key", "away_key") == [(10, 30), (30, None)]


def test_lookup_via_map_matches_inner_join(rows, dimension):
    assert values(lookup_via_map(rows, dimension.dropna(), "name", "key")) == [
        ("x", 1, 2, 10)
    ]


def test_attach_constant_key_requires_exactly_one_match(rows, dimension):
    keyed_df = attach_constant_key(rows, dimension, F.col("name") == "z", "key")
    assert values(keyed_df, "key") == [(30,)] * 3
    with pytest.raises(LookupError, match="no member"):
        attach_constant_key(rows, dimension, F.col("name") == "q", "key")
    with pytest.raises(LookupError, match="several"):
        attach_constant_key(rows, dimension, F.col("key") > 0, "key")


def test_int_and_bigint_join_keys_match_by_value(spark, rows):
    bigint_df = make_df(spark, "a bigint", [(3,), (2**32 + 1,)])
    assert (
        values(only_in(rows, bigint_df, ["a"]), "a")
        == values(only_in(bigint_df, rows, ["a"]))
        == [(3,)]
    )


@pytest.mark.parametrize("joined", [False, True], ids=["aggregated", "joined"])
def test_skew_join_optimization_applies_to_derived_dimensions(spark, configure, joined):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS k"
    )
    keys_df = spark.range(5000).selectExpr("id % 1000 AS k").distinct()
    if joined:
        keys_df = only_in(keys_df, spark.range(2000), {"k": "id"})
    totals_df = only_in(facts_df, keys_df, ["k"]).groupBy("k").sum("id")
    assert len(totals_df.collect()) == 1000
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()
