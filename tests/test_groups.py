import pytest
from pyspark.sql import functions as F

from matchmart import league
from matchmart.operators.groups import (
    get_max_row_per_key,
    find_hot_keys,
    add_window_columns,
    rank_descending,
)
from matchmart.session import MAX_GROUP_ROWS
from tests.support import make_df, values


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 0 and the null key each have a third of the rows."""
    return spark.range(900).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id % 40 END AS g",
        "hash(id) % 7 AS value",
    )


def test_find_hot_keys_returns_only_keys_above_row_limit(rows, configure):
    assert find_hot_keys(rows, ["g"]) is None
    configure(MAX_GROUP_ROWS, 20)
    assert values(find_hot_keys(rows, ["g"])) == [(None,), (0,)]


@pytest.mark.parametrize("limit", [2, 20])
def test_splitting_hot_keys_preserves_window_results(rows, configure, limit):
    def apply_window(hot_keys_df):
        return add_window_columns(
            rows,
            ["g"],
            [F.desc("value"), "id"],
            hot_keys_df,
            position="n",
            running={"total": F.col("value")},
            highest={"peak": F.col("id")},
            nearby=lambda w: {
                "next": F.lead("id").over(w),
                "third": F.lag("id", 3).over(w),
            },
            reach=3,
        )

    configure(MAX_GROUP_ROWS, limit)
    assert values(apply_window(find_hot_keys(rows, ["g"]))) == values(
        apply_window(None)
    )


def test_splitting_hot_keys_preserves_ranks(rows, configure):
    configure(MAX_GROUP_ROWS, 20)
    ranked_df = rank_descending(
        rows, ["g"], "value", "rank", find_hot_keys(rows, ["g"])
    )
    assert values(ranked_df) == values(
        rank_descending(rows, ["g"], "value", "rank", None)
    )


def test_max_row_per_key_ranks_nulls_lowest(spark):
    df = make_df(
        spark, "k int, a int, b int", [(1, None, 9), (1, -5, None), (1, -5, -1)]
    )
    assert values(get_max_row_per_key(df, ["k"], ["a", "b"])) == [(1, -5, -1)]
