"""Tests for shuffling rows as serialized batches (parcels). All rows are synthetic."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchmart.models import queries
from matchmart.operators import parcels
from tests.support import make_df, sort_rows, values


@pytest.mark.parametrize("most_lanes", [1, parcels.MAX_LANES])
def test_rows_reach_target_partition_unchanged(spark, monkeypatch, most_lanes):
    monkeypatch.setattr(parcels, "MAX_LANES", most_lanes)
    full_row = (2, -(2**63), "é\0", date(1, 1, 1), datetime(2025, 3, 9, 2, 30, 0, 1))
    null_row = (2, None, None, None, None)
    blank_row = (0, 0, "", None, None)
    schema = "lane int, id bigint, name string, day date, seen timestamp_ntz"
    df = make_df(spark, schema, [full_row, null_row, blank_row, null_row])
    partition_id = F.spark_partition_id()
    assert values(
        parcels.repartition_by_id(df, "lane", 3).select(partition_id, "*")
    ) == values(df)
    counts_df = parcels.repartition_by_id(df, "lane", 3, count="uses").select(
        partition_id, "*"
    )
    assert values(counts_df) == sort_rows(
        [(*full_row, 1), (*null_row, 2), (*blank_row, 1)]
    )


def test_pack_batches_consumes_all_input_before_yielding(monkeypatch):
    monkeypatch.setattr(parcels, "BUFFER_BYTES", 1)
    monkeypatch.setattr(parcels, "MAX_PARCEL_ROWS", 2)
    batches = iter([pa.record_batch({"lane": [1, 0, 1, 1], "id": [1, 2, 3, 4]})] * 2)
    packed_batches = parcels._pack_batches(batches, "lane")
    first_batch = next(packed_batches)
    assert not list(batches)
    packed_table = pa.Table.from_batches([first_batch, *packed_batches])
    assert packed_table["lane"].to_pylist() == [0, 1, 1] * 2
    assert (
        parcels._deserialize_parquet(packed_table["parcel"])["id"].to_pylist()
        == [2, 1, 3, 4] * 2
    )
