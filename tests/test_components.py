from itertools import pairwise
from random import Random

import pytest

from matchmart.operators import batches
from matchmart.operators.components import connected_components
from tests.support import make_df, values


def reference_components(edges):
    components = {}
    for scope, a, b in edges:
        if a != b:
            merged = components.get((scope, a), {a}) | components.get((scope, b), {b})
            components.update({(scope, node): merged for node in merged})
    return sorted(
        (scope, node, min(component)) for (scope, node), component in components.items()
    )


@pytest.mark.parametrize(
    "hot_scopes", [[], [1, 2]], ids=["within tasks", "across the cluster"]
)
def test_connected_components_handles_long_chains_hubs_and_self_loops(
    spark, hot_scopes
):
    rng = Random(3)
    chain = [(1, a, b) for a, b in pairwise(rng.sample(range(1000), 120))]
    hub = [(2, 500, leaf) for leaf in range(450, 550)]
    random_edges = [
        (s, rng.randrange(90), rng.randrange(90)) for s in (2, 3) for _ in range(50)
    ]
    edges = chain + hub + random_edges + random_edges[:9] + [(3, 777, 777)]
    hot_keys_df = (
        make_df(spark, "scope bigint", [(scope,) for scope in hot_scopes])
        if hot_scopes
        else None
    )
    result_df = connected_components(
        make_df(spark, "scope bigint, a int, b int", edges), "scope", hot_keys_df
    )
    assert values(result_df) == reference_components(edges)


@pytest.mark.parametrize("group_size", [7, 10, 45])
def test_batch_size_is_bounded_and_groups_are_not_split(
    spark, configure, monkeypatch, group_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    monkeypatch.setattr(batches, "BATCH_ROWS", 25)

    def count_rows(table):
        counts = table.group_by("g").aggregate([([], "count_all")])
        return counts.append_column("batch_rows", [[table.num_rows] * counts.num_rows])

    df = spark.range(60 * group_size).selectExpr("id % 60 AS g")
    schema = "g bigint, count_all bigint, batch_rows bigint"
    actual = values(batches.map_group_batches(df, ["g"], count_rows, schema))
    assert [row[:2] for row in actual] == [(g, group_size) for g in range(60)]
    assert max(row[2] for row in actual) <= 25 + 10 + group_size
