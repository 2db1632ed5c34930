"""A warehouse of Parquet tables with atomic multi-table commits.

Each change is a plain Spark write of the affected partitions to a new folder under ``tables/``.
A load commits by publishing a small manifest under ``versions/`` that lists each table's folders.
Readers scan only the folders in the latest manifest, so they never see a failed or interrupted
load. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.lookups import not_in, only_in
from matchmart.operators.parcels import repartition_by_id
from matchmart.operators.sizing import is_large, estimate_task_count
from matchmart.schema import Table
from matchmart.session import bucket_count
from matchmart.sources.files import HadoopFileSystem
from matchmart.sources.scratch import new_output_path

# Appends compact a partition's folders below this size to keep small files from accumulating.
SMALL_FOLDER_BYTES = 64 << 20

_log = logging.getLogger(__name__)


class StoredData(NamedTuple):
    """Metadata for stored rows: column types, folders (None if never written) and maximum key."""

    types: dict[str, str]
    folders: list[str] | None = None
    last_key: int = 0

    def together_with(self, other: StoredData) -> StoredData:
        """Merge the metadata of two writes to the same table."""
        return StoredData(
            self.types, self.folders + other.folders, max(self.last_key, other.last_key)
        )


class Warehouse:
    """The warehouse stored at ``root``. It is created when its first load is published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, str(root))
        self.root = self.files.qualified(str(root))

    @classmethod
    def in_shared_folder(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the cluster's shared folder."""
        return cls(spark, new_output_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest published version, isolated from later loads."""
        return Snapshot(self, *self._newest("versions"))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self, resume: str | None = None) -> Load:
        """Start a load, or resume the draft that job ``resume`` saved since the last publish."""
        version, manifest = self._newest("versions")
        if resume:
            manifest = self._newest(_staging_folder(resume, version))[1] or manifest
        return Load(self, version, manifest)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Yield a load and publish it if the block exits without an error."""
        load = self.begin()
        yield load
        load.publish()

    def locate(self, path: str) -> str:
        """Resolve a manifest path. Managed folders use relative paths so the root can be moved."""
        return f"{self.root}/{path}" if path.startswith("tables/") else path

    def _newest(self, folder: str) -> tuple[int, dict]:
        names = [
            n for n in self.files.names(f"{self.root}/{folder}") if n.endswith(".json")
        ]
        if not names:
            return 0, {}
        manifest = json.loads(self.files.read_text(f"{self.root}/{folder}/{names[-1]}"))
        return int(names[-1].removesuffix(".json")), manifest


class Snapshot:
    """A consistent view of all tables and the ``markers`` that jobs use to track progress."""

    def __init__(self, warehouse: Warehouse, version: int, manifest: dict):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self.markers: dict[str, Any] = dict(manifest.get("markers", {}))
        self._answers: list[tuple[DataFrame, set[str]]] = []
        self._buckets = manifest.get("buckets") or bucket_count(self.spark)
        self._tables = {
            name: StoredData(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def exists(self, table: Table) -> bool:
        """Return whether the table exists and has at least the declared columns."""
        stored = self._tables.get(table.name)
        return stored is not None and set(table.columns) <= set(stored.types)

    def is_loaded(self, table: Table) -> bool:
        """Return whether the table has been written to. Creating it does not count as a write."""
        return self._stored(table).folders is not None

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read a table with its stored schema. A missing table yields an empty DataFrame.

        If ``near`` is given, prune the scan to the partitions that its rows map to.
        """
        stored = self._stored(table)
        return self._scan(
            stored, stored.folders if near is None else self._near(table, near)
        )

    def matching(self, table: Table, keys: DataFrame | None) -> DataFrame:
        """Semi-join the table on all columns of ``keys`` (null-safe). Return all rows for None."""
        rows = self.read(table, near=keys)
        return (
            rows
            if keys is None
            else only_in(rows, keys, keys.columns, match_nulls=True)
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for name, stored in self._tables.items():
            self._scan(stored, stored.folders).createOrReplaceTempView(name)

    def last_key(self, table: Table) -> int:
        """Return the maximum surrogate key since the table's last full overwrite, or 0."""
        return self._stored(table).last_key

    def paths(self) -> set[str]:
        """Return all folders referenced by this snapshot."""
        return {
            folder
            for stored in self._tables.values()
            for folder in stored.folders or []
        }

    def _stored(self, table: Table) -> StoredData:
        return self._tables.get(table.name) or StoredData(table.types)

    def _scan(self, stored: StoredData, folders: Sequence[str] | None) -> DataFrame:
        ddl = ", ".join(f"{name} {dtype}" for name, dtype in stored.types.items())
        if not folders:
            return self.spark.createDataFrame([], ddl).limit(0)
        # Without this option, Spark's partition discovery fails across multiple root paths.
        reader = self.spark.read.schema(ddl).option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(*map(self.warehouse.locate, folders)).selectExpr(
            *stored.types
        )

    def _partition(self, table: Table, rows: DataFrame) -> Column:
        """Build each row's partition name, ``value_bucket``, using ``all`` for a missing column."""
        partition_col = table.partitioned_by
        bucket_col = table.bucketed_by
        types = table.types
        bucket_sql = f"pmod(hash(CAST({bucket_col} AS {types.get(bucket_col)})), {self._buckets})"
        value_sql = (
            f"coalesce(string({partition_col}), 'null')"
            if partition_col in rows.columns
            else "'all'"
        )
        return F.expr(
            f"{value_sql} || '_' || {bucket_sql if bucket_col in rows.columns else repr('all')}"
        )

    def _near(self, table: Table, rows: DataFrame) -> list[str]:
        if not (folders := self._stored(table).folders):
            return []
        query = rows.select(self._partition(table, rows)).distinct()
        # Cache the partition names, since a load looks up the same few keys in many tables.
        names = next(
            (result for q, result in self._answers if q.sameSemantics(query)), None
        )
        if names is None:
            self._answers.append(
                (query, names := {name for (name,) in query.collect()})
            )

        def matches_partition(folder: str) -> bool:
            value, _, bucket = _parse_partition_value(folder).partition("_")
            return any(
                f"{v}_{b}" in names for v in (value, "all") for b in (bucket, "all")
            )

        return [
            f
            for f in folders
            if names and (matches_partition(f) or not f.startswith("tables/"))
        ]


class Load(Snapshot):
    """A transaction on a snapshot. It reads its own writes; others see them after ``publish``.

    Multiple threads may write to different tables. ``replace``, ``upsert`` and ``append`` accept a
    DataFrame or a result of ``write`` or ``write_split``, and return the new rows as stored.
    """

    def __init__(self, warehouse: Warehouse, version: int, manifest: dict):
        super().__init__(warehouse, version, manifest)
        self.finished_steps: list[str] = list(manifest.get("steps", []))
        self._published = None if self.finished_steps else self._manifest()

    def create(self, table: Table, recreate: bool = False) -> None:
        """Create an empty table if it does not exist, or unconditionally with ``recreate``."""
        if recreate or table.name not in self._tables:
            self._tables[table.name] = StoredData(table.types)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as the table's content. Changes are copy-on-write."""
        external = StoredData(
            table.types, [HadoopFileSystem(self.spark, path).qualified(path)]
        )
        max_key = (
            self._scan(external, external.folders).agg(_max_key_expr(table)).first()[0]
        )
        self._tables[table.name] = external._replace(last_key=max_key)

    def replace(
        self,
        table: Table,
        rows: DataFrame | StoredData,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the table's data and schema, or only the rows that match ``within``."""
        written = self._write(table, rows)
        if within is None:
            self.create(table, recreate=True)
        else:
            self._rewrite(table, self._near(table, within), without=within)
        return self._add(table, written)

    def upsert(
        self, table: Table, rows: DataFrame | StoredData, on: Sequence[str]
    ) -> DataFrame:
        """Insert rows, replacing existing rows that match on the key columns ``on``."""
        written = self._write(table, rows)
        keys = self._scan(written, written.folders).select(*on).distinct()
        return self.replace(table, written, within=keys)

    def append(self, table: Table, rows: DataFrame | StoredData) -> DataFrame:
        written = self._write(table, rows)
        affected = set(map(_parse_partition_value, written.folders))
        get_size = self.warehouse.files.size
        candidates = (
            f
            for f in self._stored(table).folders or []
            if _parse_partition_value(f) in affected
        )
        small_folders = [
            f
            for f in candidates
            if get_size(self.warehouse.locate(f)) < SMALL_FOLDER_BYTES
        ]
        counts = Counter(map(_parse_partition_value, small_folders))
        self._rewrite(
            table,
            [
                folder
                for folder in small_folders
                if counts[_parse_partition_value(folder)] > 1
            ],
        )
        return self._add(table, written)

    def placed(self, table: Table, rows: DataFrame) -> DataFrame:
        """Add the partition name as column ``part`` and repartition the rows for writing."""
        return _rebalance_for_write(
            table, rows.withColumn("part", self._partition(table, rows)), ["part"]
        )

    def with_partition(self, table: Table, rows: DataFrame) -> DataFrame:
        """Add the partition name as column ``part`` without shuffling."""
        return rows.withColumn("part", self._partition(table, rows))

    def dealt(
        self,
        table: Table,
        rows: DataFrame,
        by: Sequence[Column | str],
        count: str | None = None,
        partitions: DataFrame | None = None,
    ) -> DataFrame:
        """Distribute rows evenly across write tasks using a batched shuffle.

        Table partitions are concatenated and split into equal ranges. Within a partition, rows with
        the same ``by`` values go to the same task. If ``count`` names a column, duplicate rows are
        collapsed and counted in it. The input is scanned twice unless ``partitions`` provides each
        ``part`` and its row count.
        """
        partition_name = self._partition(table, rows)
        num_tasks = estimate_task_count(rows)
        if partitions is None:
            partitions = rows.groupBy(partition_name).count()
        sizes = dict(sorted(partitions.collect())) or {"all_all": 1}
        *offsets, total_rows = accumulate(sizes.values(), initial=0)
        index = (
            F.array_position(F.split(F.lit(",".join(sizes)), ","), partition_name).cast(
                "int"
            )
            - 1
        )
        offset, size = (
            F.expr(f"array({', '.join(f'{number}L' for number in numbers)})[_index]")
            for numbers in (offsets, sizes.values())
        )
        task_id = F.floor(
            (offset + F.pmod(F.xxhash64(*by), size)) * num_tasks / total_rows
        )
        with_task_id = (
            rows.withColumn("_index", index).withColumn("lane", task_id).drop("_index")
        )
        return repartition_by_id(with_task_id, "lane", num_tasks, count)

    def write(
        self, table: Table, rows: DataFrame, *, in_place: bool = False
    ) -> StoredData:
        """Write data files for a table without adding them to it yet.

        ``in_place`` skips the shuffle. Use it only when each task holds few buckets, e.g. after
        ``placed`` or when reading a table with the same bucketing. Otherwise it creates many files.
        """
        return self._write_as_they_are(table, table.conform(rows), in_place)

    def write_split(
        self, rows: DataFrame, condition: Column, true_table: Table, false_table: Table
    ) -> tuple[StoredData, StoredData]:
        """Write rows that satisfy ``condition`` for ``true_table``, the rest for ``false_table``.

        The input is computed once. Each output stores values only for its own table's columns.
        """
        is_match = F.col("_chosen")
        exprs = {name: F.when(is_match, F.col(name)) for name in true_table.columns}
        for name in false_table.columns:
            exprs[name] = (
                F.col(name) if name in exprs else F.when(~is_match, F.col(name))
            )
        true_part = self._partition(true_table, rows)
        false_part = self._partition(false_table, rows)
        routed = rows.withColumn("_chosen", F.coalesce(condition, F.lit(False))).select(
            is_match.alias("chosen"),
            F.when(is_match, true_part).otherwise(false_part).alias("part"),
            *(
                exprs[n].cast(dtype).alias(n)
                for n, dtype in (true_table.types | false_table.types).items()
            ),
        )
        by = ["chosen", "part"]
        path, max_key = self._save(
            true_table, _rebalance_for_write(true_table, routed, by), by
        )
        return (
            StoredData(
                true_table.types, self._folders_in(f"{path}/chosen=true"), max_key
            ),
            StoredData(false_table.types, self._folders_in(f"{path}/chosen=false")),
        )

    def save_step(self, job: str, step: str) -> None:
        """Checkpoint progress as an unpublished draft that ``begin(resume=job)`` can resume."""
        self.finished_steps.append(step)
        draft = {**self._manifest(), "steps": self.finished_steps}
        self._store(_staging_folder(job, self.version), len(self.finished_steps), draft)

    def publish(self) -> None:
        """Commit all changes atomically. Raise ``FileExistsError`` if another load did so first."""
        manifest = self._manifest()
        if manifest != self._published:
            self._store("versions", self.version + 1, manifest)
            self.version, self._published, self.finished_steps = (
                self.version + 1,
                manifest,
                [],
            )
            _log.info("published version %d of %s", self.version, self.warehouse.root)

    def _add(
        self, table: Table, written: StoredData, instead_of: Sequence[str] = ()
    ) -> DataFrame:
        stored = self._stored(table)
        self._tables[table.name] = StoredData(
            stored.types | written.types | stored.types,
            sorted({*(stored.folders or []), *written.folders} - {*instead_of}),
            max(stored.last_key, written.last_key),
        )
        return self._scan(written, written.folders)

    def _rewrite(
        self, table: Table, folders: list[str], without: DataFrame | None = None
    ) -> None:
        if folders:
            rows = self._scan(self._stored(table), folders)
            if without is not None:
                rows = not_in(rows, without, without.columns, match_nulls=True)
            self._add(table, self._write_as_they_are(table, rows), instead_of=folders)

    def _write(self, table: Table, rows: DataFrame | StoredData) -> StoredData:
        return rows if isinstance(rows, StoredData) else self.write(table, rows)

    def _write_as_they_are(
        self, table: Table, rows: DataFrame, in_place: bool = False
    ) -> StoredData:
        with_part = rows.withColumn("part", self._partition(table, rows))
        by = ["part"]
        path, max_key = self._save(
            table,
            with_part if in_place else _rebalance_for_write(table, with_part, by),
            by,
        )
        return StoredData(table.types, self._folders_in(path), max_key)

    def _save(
        self, table: Table, rows: DataFrame, by: Sequence[str]
    ) -> tuple[str, int]:
        path = f"tables/{table.name}/{self.version + 1:06d}-{uuid4().hex[:12]}"
        observation = Observation()
        if table.surrogate_key:
            rows = rows.observe(observation, _max_key_expr(table))
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        partition_cols = [*by, table.partitioned_by] if table.partitioned_by else by
        writer.partitionBy(*partition_cols).parquet(
            self.warehouse.locate(path), compression="zstd"
        )
        _log.info("wrote %s", path)
        return path, (
            observation.get["highest"]
            if table.surrogate_key and self._folders_in(path)
            else 0
        )

    def _folders_in(self, path: str) -> list[str]:
        """List the partition folders under ``path``. Spark creates none for empty partitions."""
        return [
            f"{path}/{n}"
            for n in self.warehouse.files.names(self.warehouse.locate(path))
        ]

    def _manifest(self) -> dict:
        tables = {
            name: stored._asdict() for name, stored in sorted(self._tables.items())
        }
        return {
            "buckets": self._buckets,
            "tables": tables,
            "markers": dict(self.markers),
        }

    def _store(self, folder: str, number: int, manifest: dict) -> None:
        path = f"{self.warehouse.root}/{folder}/{number:010d}.json"
        self.warehouse.files.create_text(path, json.dumps(manifest, indent=1))


def _rebalance_for_write(table: Table, rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition so that small partitions get one task and skewed ones get as many as needed.

    A rebalance cannot split one task's output for a partition, so large input is range-partitioned.
    """
    if not (table.partitioned_by or table.bucketed_by):
        return rows
    key_cols = table.natural_key or [name for name in [table.surrogate_key] if name]
    if key_cols and is_large(rows):
        return rows.repartitionByRange(estimate_task_count(rows), *by, *key_cols)
    return rows.hint("rebalance", *by)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("/part=")[2]


def _max_key_expr(table: Table) -> Column:
    return F.expr(f"greatest(max({table.surrogate_key or 0}), 0L) AS highest")


def _staging_folder(job: str, version: int) -> str:
    return f"drafts/{job}-after-{version}"
