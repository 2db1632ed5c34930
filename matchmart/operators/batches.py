"""Vectorized processing of many small groups per batch.

Ratings and components are iterative within a competition and independent between competitions.
Spark shuffles the groups; each task then iterates over a batch of them with NumPy, which replaces
hundreds of shuffles with one. Callers must check that each group fits in a task.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import matchmart

BATCH_ROWS = 100_000

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(matchmart)


class Graph(NamedTuple):
    """An edge list whose nodes are indexed from 0 in (scope, name) order."""

    scopes: pa.Array
    names: pa.Array
    first: np.ndarray
    second: np.ndarray

    @property
    def size(self) -> int:
        return len(self.names)

    def per_node(
        self, first_weights: np.ndarray, second_weights: np.ndarray
    ) -> np.ndarray:
        """Sum edge weights by node, with separate weights for the first and second endpoints."""
        return np.bincount(self.first, first_weights, self.size) + np.bincount(
            self.second, second_weights, self.size
        )


def number_nodes(edges: pa.Table, scope: str, first: str, second: str) -> Graph:
    """Build a graph by indexing the distinct (scope, name) pairs among the edge endpoints."""
    scopes = pa.concat_arrays(edges[scope].chunks * 2)
    names = pa.concat_arrays(edges[first].chunks + edges[second].chunks)
    codes = _dense_ranks(scopes) * len(names) + _dense_ranks(names)
    _, unique_indices, node_ids = np.unique(
        codes, return_index=True, return_inverse=True
    )
    return Graph(
        scopes.take(unique_indices), names.take(unique_indices), *np.split(node_ids, 2)
    )


def map_group_batches(
    rows: DataFrame,
    keys: Sequence[str],
    batch_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to Arrow tables of many groups each, never splitting a group."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        current_group = None
        for batch in batches:
            groups = batch["_group"].to_numpy()
            split_index = int(np.searchsorted(groups, groups[-1]))
            if (
                groups[-1] != current_group
                and sum(map(len, buffer)) + split_index >= BATCH_ROWS
            ):
                yield from batch_fn(
                    pa.Table.from_batches([*buffer, batch[:split_index]])
                ).to_batches()
                buffer, batch = [], batch[split_index:]
            buffer.append(batch)
            current_group = groups[-1]
        if buffer:
            yield from batch_fn(pa.Table.from_batches(buffer)).to_batches()

    partitioned = rows.withColumn("_group", F.xxhash64(*keys)).repartition("_group")
    return partitioned.sortWithinPartitions("_group").mapInArrow(
        process_partition, schema
    )


def _dense_ranks(values: pa.Array) -> np.ndarray:
    encoded = values.dictionary_encode()
    ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
    return ranks[encoded.indices.to_numpy()]
