from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from matchmart.llm import queries
from matchmart.llm.sharding import (
    sample_allocation_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import documents, with_clashing_columns
from tests.support import values


def test_allocation_matrix_has_exact_margins_and_hypergeometric_cells():
    rng = np.random.default_rng(1)
    sizes = np.array([20, 0, 50, 31])
    matrices = np.array([sample_allocation_matrix(sizes, 3, rng) for _ in range(3000)])
    assert (matrices.sum(axis=2) == sizes).all() and (
        matrices.sum(axis=1) == [34, 34, 33]
    ).all()
    fraction = 34 / 101
    assert matrices[:, 2, 1].mean() == pytest.approx(50 * fraction, rel=0.01)
    assert matrices[:, 2, 1].var() == pytest.approx(
        50 * fraction * (1 - fraction) * 51 / 100, rel=0.1
    )


def test_allocation_matrix_scales_to_billions_of_rows():
    matrix = sample_allocation_matrix(
        np.full(300, 100_000_000), 8, np.random.default_rng(1)
    )
    assert (matrix.sum(axis=0) == 3_750_000_000).all()


@pytest.mark.parametrize("count, shards", [(0, 3), (2, 5), (103, 8)])
def test_each_row_gets_unique_slot_in_balanced_shards(spark, count, shards):
    rows = [
        (None, None),
        (None, None),
        (1, "x" * 200_000),
        *((n % 40, "") for n in range(100)),
    ]
    docs = with_clashing_columns(documents(spark, rows[:count]))
    result = shuffle_into_shards(docs.selectExpr("*", "'old' AS slot"), shards)
    assert values(result.drop("shard", "slot")) == values(docs)
    assert values(result, "slot", "shard") == [divmod(n, shards) for n in range(count)]


def test_shuffle_is_uniform_and_depends_only_on_seed(spark, configure):
    ids = spark.range(8000)

    def collect_assignments(df, seed):
        return np.array(values(shuffle_into_shards(df, 4, ["id"], seed)))

    baseline = collect_assignments(ids, 1)
    cell_counts = Counter(
        zip(baseline[:, 0] // 1000, baseline[:, 1], baseline[:, 2] // 500)
    )
    chi_square = sum((observed - 62.5) ** 2 / 62.5 for observed in cell_counts.values())
    assert len(cell_counts) == 128 and 60 < chi_square < 160
    configure("spark.sql.shuffle.partitions", 3)
    assert (collect_assignments(ids.repartition(5), 1) == baseline).all()
    assert (
        collect_assignments(ids, 2)[:, 1] == baseline[:, 1]
    ).mean() == pytest.approx(0.25, abs=0.03)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(90), 2, ["id"]), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
    ] == list(range(45))


def test_query_measures_utf8_bytes_without_python_udfs(spark, tmp_path):
    documents(spark, [(1, "é"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.shuffled_shards(spark, str(tmp_path))
    assert values(result.drop("shard")) == [
        (1, 3, 235179326, "rows", 0, None),
        (2, 1, 0, "rows", 0, None),
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "ExistingRDD"))
