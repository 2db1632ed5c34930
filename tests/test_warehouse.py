import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matchmart.schema import Field, Table
from matchmart.session import BUCKETS
from matchmart.sources import scratch
from matchmart.sources import warehouse as storage
from matchmart.sources.retention import unused_folders
from matchmart.sources.warehouse import Warehouse
from tests.support import make_df, values

ITEMS_TABLE = Table(
    "items",
    (Field("id", "bigint", required=True), Field("shelf", "string")),
    surrogate_key="id",
)
SHELVES_TABLE = Table("shelves", (Field("shelf", "string"),))
BUCKETED_TABLE = Table(
    "by_shelf", ITEMS_TABLE.fields, surrogate_key="id", bucketed_by="shelf"
)
PARTITIONED_BUCKETED_TABLE = Table(
    "by_both", ITEMS_TABLE.fields, partitioned_by="id", bucketed_by="shelf"
)


@pytest.fixture
def stocked(spark, warehouse):
    with warehouse.load() as load:
        load.replace(
            ITEMS_TABLE, make_df(spark, ITEMS_TABLE, [(1, "a"), (2, "a"), (3, None)])
        )
    return warehouse


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(ITEMS_TABLE).dtypes == [("id", "bigint"), ("shelf", "string")]
    assert warehouse.read(ITEMS_TABLE).isEmpty()


def test_create_preserves_existing_rows_unless_recreate_is_set(stocked):
    with stocked.load() as load:
        load.create(ITEMS_TABLE)
    assert (stocked.snapshot().version, stocked.read(ITEMS_TABLE).count()) == (1, 3)
    with stocked.load() as load:
        load.create(ITEMS_TABLE, recreate=True)
    assert stocked.read(ITEMS_TABLE).isEmpty()


def test_optional_columns_default_to_null_and_missing_required_columns_raise(
    spark, stocked
):
    with stocked.load() as load:
        load.append(ITEMS_TABLE, make_df(spark, "id int", [(9,)]))
        with pytest.raises(ValueError, match="required"):
            load.append(ITEMS_TABLE, make_df(spark, SHELVES_TABLE, [("a",)]))
    assert values(stocked.read(ITEMS_TABLE))[-1] == (9, None)
    assert stocked.snapshot().last_key(ITEMS_TABLE) == 9


def test_failed_load_publishes_no_tables(spark, stocked):
    with pytest.raises(ZeroDivisionError), stocked.load() as load:
        load.replace(ITEMS_TABLE, make_df(spark, ITEMS_TABLE, [(7, "b")]))
        load.replace(SHELVES_TABLE, make_df(spark, SHELVES_TABLE, [("b",)]))
        assert values(load.read(ITEMS_TABLE)) == [(7, "b")]
        raise ZeroDivisionError
    assert stocked.read(ITEMS_TABLE).count() == 3
    assert not stocked.snapshot().exists(SHELVES_TABLE)
    assert len(unused_folders(stocked)) == 2


def test_snapshot_is_isolated_from_later_loads(stocked):
    snapshot = stocked.snapshot()
    with stocked.load() as load:
        load.replace(ITEMS_TABLE, load.read(ITEMS_TABLE).filter("id = 1"))
    assert (snapshot.read(ITEMS_TABLE).count(), stocked.read(ITEMS_TABLE).count()) == (
        3,
        1,
    )


def test_second_concurrent_load_is_rejected(stocked):
    first, second = stocked.begin(), stocked.begin()
    first.markers["by"], second.markers["by"] = "first", "second"
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert stocked.snapshot().markers == {"by": "first"}


def test_upsert_replaces_all_matching_rows_including_null_keys(spark, stocked):
    with stocked.load() as load:
        load.upsert(
            ITEMS_TABLE, make_df(spark, ITEMS_TABLE, [(4, None), (5, "b")]), ["shelf"]
        )
        load.append(ITEMS_TABLE, make_df(spark, ITEMS_TABLE, [(6, "b")]))
    assert values(stocked.read(ITEMS_TABLE), "id") == [(1,), (2,), (4,), (5,), (6,)]


def test_upserts_on_different_keys_apply_in_order_and_are_read_without_a_join(
    spark, stocked
):
    changes = [
        ((1, "b"), "id"),
        ((4, "a"), "shelf"),
        ((5, "c"), "id"),
        ((1, "a"), "id"),
    ]
    with stocked.load() as load:
        for row, key_column in changes:
            load.upsert(ITEMS_TABLE, make_df(spark, ITEMS_TABLE, [row]), [key_column])
    df = stocked.read(ITEMS_TABLE)
    assert values(df) == [(1, "a"), (3, None), (4, "a"), (5, "c")]
    assert "Join" not in df._jdf.queryExecution().analyzed().toString()


def test_replace_with_empty_input_deletes_specified_keys(spark, stocked):
    with stocked.load() as load:
        load.replace(
            ITEMS_TABLE,
            make_df(spark, ITEMS_TABLE, []),
            within=make_df(spark, SHELVES_TABLE, [("a",)]),
        )
    assert values(stocked.read(ITEMS_TABLE)) == [(3, None)]


@pytest.mark.parametrize(
    "table", [ITEMS_TABLE, BUCKETED_TABLE], ids=["plain", "bucketed"]
)
def test_upserts_move_rows_between_partitions_and_track_max_surrogate_key(
    spark, warehouse, table
):
    for i in range(4):
        with warehouse.load() as load:
            load.upsert(table, make_df(spark, table, [(i % 3, f"s{i}")]), ["id"])
        assert load.last_key(table) == min(i, 2)
    assert values(warehouse.read(table)) == [(0, "s3"), (1, "s1"), (2, "s2")]


def test_reads_and_upserts_prune_partitions_by_key(spark, warehouse, configure):
    configure(BUCKETS, 1000)
    rows = [(item_id, shelf) for item_id in (1, 2) for shelf in ("a", "b")]
    with warehouse.load() as load:
        load.replace(PARTITIONED_BUCKETED_TABLE, make_df(spark, ITEMS_TABLE, rows))
    paths_before = load.paths()
    configure(BUCKETS, 1)
    with warehouse.load() as load:
        assert (
            values(
                load.read(
                    PARTITIONED_BUCKETED_TABLE,
                    near=make_df(spark, SHELVES_TABLE, [("a",)]),
                )
            )
            == rows[::2]
        )
        assert (
            values(
                load.read(
                    PARTITIONED_BUCKETED_TABLE, near=make_df(spark, "id int", [(2,)])
                )
            )
            == rows[2:]
        )
        load.upsert(
            PARTITIONED_BUCKETED_TABLE,
            make_df(spark, ITEMS_TABLE, rows[:1]),
            ["id", "shelf"],
        )
    assert (len(paths_before), len(paths_before & load.paths()), len(load.paths())) == (
        4,
        3,
        4,
    )
    assert values(load.read(PARTITIONED_BUCKETED_TABLE)) == rows


def test_small_appends_are_compacted_and_empty_appends_are_noops(
    spark, stocked, monkeypatch
):
    for item_id in range(4, 10):
        with stocked.load() as load:
            load.append(ITEMS_TABLE, make_df(spark, ITEMS_TABLE, [(item_id, "a")]))
        assert len(load.paths()) == 2
    paths_before = load.paths()
    with stocked.load() as load:
        load.append(ITEMS_TABLE, make_df(spark, ITEMS_TABLE, []))
    assert (load.version, load.read(ITEMS_TABLE).count()) == (7, 9)
    monkeypatch.setattr(storage, "SMALL_FOLDER_BYTES", 1)
    load.append(ITEMS_TABLE, make_df(spark, ITEMS_TABLE, [(10, "a")]))
    assert load.paths() > paths_before


@pytest.mark.parametrize(
    ("condition", "chosen"), [("shelf = 'a'", 2), ("id > 0", 3), ("id < 0", 0)]
)
def test_split_write_routes_each_row_to_exactly_one_table(stocked, condition, chosen):
    with stocked.load() as load:
        splits = load.write_split(
            load.read(ITEMS_TABLE), F.expr(condition), BUCKETED_TABLE, SHELVES_TABLE
        )
        load.replace(BUCKETED_TABLE, splits[0])
        load.replace(SHELVES_TABLE, splits[1])
    assert (
        values(stocked.read(BUCKETED_TABLE))
        == values(stocked.read(ITEMS_TABLE))[:chosen]
    )
    assert stocked.read(SHELVES_TABLE).count() == 3 - chosen


def test_warehouse_copy_is_complete_without_unused_folders(spark, stocked, tmp_path):
    with stocked.load() as load:
        load.replace(ITEMS_TABLE, load.read(ITEMS_TABLE))
        load.upsert(ITEMS_TABLE, make_df(spark, ITEMS_TABLE, [(8, "a")]), ["shelf"])
    unused_names = [Path(folder).name for folder in unused_folders(stocked)]
    assert len(unused_names) == 2
    source_root = stocked.root.removeprefix("file:")
    shutil.copytree(
        source_root, tmp_path / "copy", ignore=shutil.ignore_patterns(*unused_names)
    )
    assert values(Warehouse(spark, tmp_path / "copy").read(ITEMS_TABLE)) == [
        (3, None),
        (8, "a"),
    ]


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_folder_config():
    configured_session = make_stub_session(
        "yarn", {scratch.SHARED_FOLDER_CONF: "hdfs:///shared/"}
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_CONF):
        scratch.get_shared_folder(make_stub_session("yarn", {}))


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer(spark)
    first_df = checkpointer.advance(spark.range(3))
    (first_checkpoint_dir,) = {
        Path(file.removeprefix("file:")).parent for file in first_df.inputFiles()
    }
    assert values(checkpointer.advance(first_df.selectExpr("id + 1 AS id"))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert not first_checkpoint_dir.exists()
