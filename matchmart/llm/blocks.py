"""Hash partitioning into small blocks, and a distributed count of each block's recurring keys.

Deduplication looks up tens of keys per line of text, and a few hot keys occur in a large share of
all documents. Each block pre-aggregates its keys, so even the most frequent key is shuffled only
once per block, and the counts are serialized as one row per block and key range. The texts are
shuffled once: Spark reuses that exchange for every later pass within the same query.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import CHUNK_BYTES, sizes_to_offsets, run_offsets
from matchmart.session import shuffle_partitions

BLOCK_BYTES = 4 << 20
_BYTES_PER_ROW = 64


class Tally(NamedTuple):
    """Hash keys with the occurrence count and minimum tag of each."""

    keys: np.ndarray
    counts: np.ndarray
    tags: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Table) -> "Tally":
        byte_planes = [
            np.frombuffer(p, np.uint8).reshape(24, -1)
            for p in packed["tally"].to_pylist()
        ]
        records = (
            np.hstack([np.empty((24, 0), np.uint8), *byte_planes])
            .T.copy()
            .view(np.int64)
        )
        keys, counts, tags = records.T.copy()
        return cls(keys.view(np.uint64), counts, tags)

    def pack(self, offsets: np.ndarray) -> pa.Array:
        """Serialize each slice as a binary value, grouping bytes by significance for compression."""
        records = np.column_stack(
            [self.keys.view(np.int64), self.counts, self.tags]
        ).view(np.uint8)
        return pa.array(
            [records[start:stop].T.tobytes() for start, stop in pairwise(offsets)],
            pa.binary(),
        )

    def take(self, indices: np.ndarray) -> "Tally":
        return Tally(*(column[indices] for column in self))

    def totals(self) -> tuple["Tally", np.ndarray]:
        """Aggregate by key. Return the totals sorted by key and each entry's index into them."""
        order = np.argsort(self.keys)
        keys, counts, tags = self.take(order)
        offsets = run_offsets(keys)
        inverse = np.empty_like(order)
        inverse[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts = offsets[:-1]
        return (
            Tally(
                keys[starts],
                np.add.reduceat(counts, starts),
                np.minimum.reduceat(tags, starts),
            ),
            inverse,
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        return pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()


class Blocks:
    """Hash-partitions ``rows`` on the ``by`` columns into blocks of about ``BLOCK_BYTES``.

    Block assignment is deterministic, so a retried task sees the same block.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str], total_bytes: int):
        self.count = max(
            shuffle_partitions(rows.sparkSession), -(-total_bytes // BLOCK_BYTES)
        )
        block_id = F.pmod(F.xxhash64(*by), F.lit(self.count))
        self._rows = rows.withColumn("block", block_id).repartition("block")

    @classmethod
    def of_texts(cls, rows: DataFrame) -> "Blocks":
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _BYTES_PER_ROW
        )
        return cls(rows, ["doc_id", "text"], rows.agg(F.sum(row_bytes)).first()[0] or 0)

    def visit(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func(block)``, or ``func(block, side_rows)`` with ``side_input`` cogrouped."""
        blocks = self._rows.groupBy("block")
        if side_input is None:
            return blocks.applyInArrow(lambda block: func(block), schema)
        cogrouped = blocks.cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, side_rows: func(block, side_rows), schema
        )

    def recurring(
        self,
        count_keys: Callable[..., Tally],
        min_count: int,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Return, per block, the global totals of its keys that occur at least ``min_count`` times.

        ``count_keys`` is called like ``func`` in ``visit``. Pass the result to ``visit`` as a side
        input and deserialize it with ``Tally.unpack``.
        """
        n_key_ranges = self.count

        def pre_aggregate(block: pa.Table, *side_rows: pa.Table) -> pa.Table:
            totals, _ = count_keys(block, *side_rows).totals()
            key_range = ((totals.keys >> 32) * n_key_ranges >> 32).astype(np.int64)
            offsets = run_offsets(key_range)
            return pa.table(
                {
                    "key_range": key_range[offsets[:-1]],
                    "block": pa.repeat(block["block"][0], len(offsets) - 1),
                    "size": np.diff(offsets),
                    "tally": totals.pack(offsets),
                }
            )

        def merge_counts(packed: pa.Table) -> pa.Table:
            totals, inverse = Tally.unpack(packed).totals()
            is_frequent = totals.counts[inverse] >= min_count
            block_ids = np.repeat(
                packed["block"].to_numpy(), packed["size"].to_numpy()
            )[is_frequent]
            offsets = run_offsets(block_ids)
            packed_totals = totals.take(inverse[is_frequent]).pack(offsets)
            return pa.table({"block": block_ids[offsets[:-1]], "tally": packed_totals})

        partial_counts = self.visit(
            pre_aggregate,
            "key_range long, block long, size long, tally binary",
            side_input,
        )
        return partial_counts.groupBy("key_range").applyInArrow(
            merge_counts, "block long, tally binary"
        )


def doc_id_sort_keys(rows: pa.Table) -> np.ndarray:
    """Return ``doc_id`` values as sort keys, with nulls ordered last."""
    return rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def map_groups(
    rows: DataFrame,
    payload_column: str,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to tables of whole groups, with about ``CHUNK_BYTES`` in ``payload_column``.

    The grouping key is the long column ``group``. The caller must bound the size of each group.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else []), batch]
            )
            starts = run_offsets(buffer["group"].to_numpy())[:-1]
            byte_offsets = sizes_to_offsets(
                pc.binary_length(buffer[payload_column]).to_numpy()
            )[starts]
            chunk_starts = starts[run_offsets(byte_offsets // CHUNK_BYTES)[:-1]]
            for start, stop in pairwise(chunk_starts):
                yield from func(buffer[start:stop]).to_batches()
            buffer = buffer[chunk_starts[-1] :]
        if buffer:
            yield from func(buffer).to_batches()

    return (
        rows.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(process_partition, schema)
    )
