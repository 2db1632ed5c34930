import pytest

from matchmart.operators import keys
from matchmart.operators.keys import dense_keys, number_rows, unique_keys
from tests.support import values


@pytest.fixture
def members(spark):
    return spark.range(3000).selectExpr(
        "nullif(id, 0) AS member", "int(id % 3) AS cohort"
    )


def collect_keys(df):
    return [key for (key,) in values(df, "key")]


@pytest.mark.parametrize("assign", [dense_keys, unique_keys])
def test_keys_are_independent_of_input_partitioning(members, assign):
    keyed_df = assign(members.repartition(7), "key", ["member"], 50)
    assert values(keyed_df) == values(
        assign(members.orderBy("cohort"), "key", ["member"], 50)
    )
    assert len(set(collect_keys(keyed_df))) == 3000
    assert min(collect_keys(keyed_df)) > 50


@pytest.mark.parametrize("assign", [dense_keys, unique_keys])
def test_keys_are_stable_when_lost_shuffle_output_is_recomputed(spark, members, assign):
    keyed_df = assign(members.repartition(7), "key", ["member"])
    before = values(keyed_df)
    spark_env = spark._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert values(keyed_df) == before


@pytest.mark.parametrize("broadcast_limit", [0, keys.MAX_BROADCAST_OFFSETS])
def test_dense_keys_are_consecutive(members, monkeypatch, broadcast_limit):
    monkeypatch.setattr(keys, "MAX_BROADCAST_OFFSETS", broadcast_limit)
    assert collect_keys(dense_keys(members, "key", ["member"], 10)) == list(
        range(11, 3011)
    )


def test_keys_increase_by_day_for_each_member(spark):
    versions_df = spark.range(600).selectExpr("id % 50 AS member", "-id AS day")
    keyed_df = unique_keys(versions_df, "key", ["member"], day="day")
    sorted_by_key = [
        (member, day) for member, _, day in values(keyed_df, "member", "key", "day")
    ]
    assert sorted_by_key == sorted(sorted_by_key)


@pytest.mark.parametrize("broadcast_limit", [0, keys.MAX_BROADCAST_OFFSETS])
def test_number_rows_handles_duplicates_across_files(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_OFFSETS", broadcast_limit)
    spark.range(0, 1000, 1, 6).selectExpr("'same' AS value").write.parquet(
        f"{tmp_path}/copies"
    )
    numbered_df = number_rows(spark.read.parquet(f"{tmp_path}/copies"), "key", after=5)
    assert numbered_df.columns == ["value", "key"]
    assert collect_keys(numbered_df) == list(range(6, 1006))


def test_number_rows_supports_non_file_sources(members):
    assert collect_keys(number_rows(members, "key")) == list(range(1, 3001))


def test_row_numbers_are_unique_after_explode_or_join_fan_out(spark, tmp_path):
    spark.range(0, 100, 1, 2).write.parquet(f"{tmp_path}/rows")
    source_df = spark.read.parquet(f"{tmp_path}/rows")
    duplicate_ids_df = spark.range(200).selectExpr("id % 100 AS id")
    for doubled_df in (
        source_df.selectExpr("explode(array(id, id))"),
        source_df.join(duplicate_ids_df, "id"),
    ):
        assert collect_keys(number_rows(doubled_df, "key")) == list(range(1, 201))
