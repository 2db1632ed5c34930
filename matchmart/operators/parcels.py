"""Shuffle narrow rows efficiently by packing them into Parquet blobs.

A shuffle uses at least eight bytes per value and compresses row by row, so rows of small numbers
and repeated strings grow to five to ten times their stored size. Here each row is assigned to a
bucket, which holds at most one task's share of the input. Rows from the same bucket are serialized
into Parquet blobs. Spark shuffles the blobs by bucket ID, and the receiving task deserializes them.

Both stages consume all of their task's input before emitting output, so that the connection to the
Python worker is never full in both directions. A map task buffers its split as serialized blobs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import matchmart
from matchmart.operators.sizing import estimate_task_count

# A task serializes its buffered rows whenever they reach this size.
BUFFER_BYTES = 64 << 20
MAX_PARCEL_ROWS = 20_000
# Above this many buckets, blobs would hold too few rows to reduce the shuffle size.
MAX_LANES = 4096

# Transforms an Arrow table of complete buckets. The result may have additional columns.
ArrowTransform = Callable[[pa.Table], pa.Table]

cloudpickle.register_pickle_by_value(matchmart)


def repartition_by_id(
    rows: DataFrame, lane: str, num_partitions: int, count: str | None = None
) -> DataFrame:
    """Repartition by the zero-based partition ID in column ``lane``, then drop that column.

    If ``count`` is set, deduplicate each partition and store the occurrence counts in that column.
    """

    def count_occurrences(table: pa.Table) -> pa.Table:
        groups = table.group_by(table.column_names, use_threads=False)
        return groups.aggregate([([], "count_all")]).rename_columns(
            [*table.column_names, count]
        )

    transform, extra_fields = (
        (count_occurrences, [f"{count} bigint"]) if count else (lambda table: table, [])
    )
    return _map_packed_partitions(
        rows,
        lane,
        num_partitions,
        lambda df: df.repartitionById(num_partitions, lane),
        transform,
        *extra_fields,
    )


def map_by_hash(rows: DataFrame, hashed: str, transform: ArrowTransform) -> DataFrame:
    """Apply ``transform`` to Arrow tables of bounded size, co-locating rows by column ``hashed``.

    The column should not be heavily skewed. It is dropped before ``transform`` is called.
    """
    # Buckets can collide, so size each at half a task's input and use twice as many partitions.
    num_buckets = 2 * estimate_task_count(rows)
    bucketed = rows.withColumn(hashed, F.pmod(hashed, F.lit(num_buckets)))
    return _map_packed_partitions(
        bucketed,
        hashed,
        num_buckets,
        lambda df: df.repartition(2 * num_buckets, hashed),
        transform,
    )


def _map_packed_partitions(
    rows: DataFrame,
    lane: str,
    num_buckets: int,
    shuffle: Callable[[DataFrame], DataFrame],
    transform: ArrowTransform,
    *extra_fields: str,
) -> DataFrame:
    schema = ", ".join(
        [
            *(f"`{name}` {dtype}" for name, dtype in rows.drop(lane).dtypes),
            *extra_fields,
        ]
    )
    shuffle_input = rows.withColumn(lane, F.col(lane).cast("int"))
    use_packing = num_buckets <= MAX_LANES
    if use_packing:
        shuffle_input = shuffle_input.mapInArrow(
            lambda batches: _pack_batches(batches, lane), f"{lane} int, parcel binary"
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            table = pa.Table.from_batches(non_empty_batches)
            result = transform(
                _deserialize_parquet(table["parcel"])
                if use_packing
                else table.drop_columns(lane)
            )
            yield from result.to_batches(MAX_PARCEL_ROWS)

    return shuffle(shuffle_input).mapInArrow(process_partition, schema)


def _pack_batches(
    batches: Iterator[pa.RecordBatch], lane: str
) -> Iterator[pa.RecordBatch]:
    packed_batches = []
    for table in _buffer_batches(batches):
        bucket_ids, payload = table[lane].to_numpy(), table.drop_columns(lane)
        sort_indices = np.argsort(bucket_ids, kind="stable")
        groups = np.split(
            sort_indices, np.flatnonzero(np.diff(bucket_ids[sort_indices])) + 1
        )
        chunked_groups = (
            np.split(group, range(MAX_PARCEL_ROWS, len(group), MAX_PARCEL_ROWS))
            for group in groups
        )
        chunk_indices = [indices for chunks in chunked_groups for indices in chunks]
        blobs = pa.array(
            [_serialize_parquet(payload.take(indices)) for indices in chunk_indices],
            pa.binary(),
        )
        blob_bucket_ids = bucket_ids[[indices[0] for indices in chunk_indices]]
        packed_batches.append(pa.record_batch({lane: blob_bucket_ids, "parcel": blobs}))
    return iter(packed_batches)


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield table
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _serialize_parquet(rows: pa.Table) -> bytes:
    # IDs and hashes have high cardinality, so dictionary encoding would only increase their size.
    dictionary_columns = [
        field.name for field in rows.schema if field.type != pa.int64()
    ]
    write_options = {"write_statistics": False, "store_schema": False}
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=dictionary_columns,
        **write_options,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_parquet(blobs: pa.ChunkedArray) -> pa.Table:
    files = (pq.ParquetFile(pa.BufferReader(blob.as_buffer())) for blob in blobs)
    return pa.concat_tables(
        file.read(use_threads=False) for file in files
    ).combine_chunks()
