"""Test shuffle and sort sizes for large reloads, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from matchmart import tables
from matchmart.operators import sizing
from matchmart.session import TASK_INPUT_BYTES
from matchmart.sources.scratch import materialize
from tests.support import values


def test_player_counts_are_aggregated_in_write_tasks(spark, warehouse):
    player_exprs = ("string(id % 700) AS player", "int(id % 3) AS jersey_no")
    df = spark.range(5000).selectExpr(
        *player_exprs, "IF(id % 2 = 0, 'Forward', NULL) AS position_name"
    )
    counts_df = warehouse.begin().dealt(
        tables.DIM_PLAYER, df, tables.PLAYER, count="uses"
    )
    assert values(counts_df) == values(df.groupBy(*tables.PLAYER).count())
    assert max(values(counts_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        400,
    )


def test_small_splits_reduces_split_size_and_restores_it_on_error(spark, configure):
    df = materialize(spark.range(0, 20_000, 1, 1))
    configure(TASK_INPUT_BYTES, sizing.estimate_input_bytes(df) // 30)
    with pytest.raises(KeyError), sizing.small_splits(spark):
        assert df.select("id").rdd.getNumPartitions() >= 10
        raise KeyError
    assert df.select("id").rdd.getNumPartitions() == 1
