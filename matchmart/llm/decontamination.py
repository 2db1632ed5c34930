"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. As in LSH
Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition converts
the containment threshold into a similarity that MinHash can detect. Documents are hashed in windows
sized for the partition. A shared shingle is the minimum of both the item and its window with
probability at least 1 / (item size + window size), regardless of its position in the document. This
bounds the false negative rate, even for items that cross a window boundary or are fragmented.
Candidates are verified against the full shingle sets.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm import arrays, sketches
from matchmart.llm.arrays import RaggedArray, concat_ranges
from matchmart.llm.selection import anti_join
from matchmart.llm.sharing import broadcast_with_code
from matchmart.operators.checks import union_all
from matchmart.sources.scratch import materialize

_MIN_PARTITION_SHINGLES = 4
_FILTER_BITS = 22
_MATCHES_SCHEMA = "doc_id long, text_hash long, item_id long, item_shingles long, shared_shingles long"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.5,
    miss_rate: float = 1e-6,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Find pairs where a document contains at least ``threshold`` of an item's distinct shingles.

    The default threshold is low because one changed word alters a third of a short item's shingles.
    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, the document's ``text_hash``,
    ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``. Case and punctuation
    are ignored. A pair exactly at the threshold is missed with probability at most ``miss_rate``.
    Documents are never shuffled: items are broadcast in blocks of about ``index_bytes`` of text,
    with one scan of the documents per block.

    On either side, texts that are null or shorter than a shingle never match, and long texts are
    not truncated. Null ids are preserved. Duplicate items are deduplicated; duplicate documents are
    each reported. Other columns are ignored, and an empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    keyed = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    total_bytes = (
        items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / index_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        index_bc = broadcast_with_code(
            docs.sparkSession,
            _BenchmarkIndex(block_items, shingle_words, threshold, miss_rate),
        )
        try:
            return materialize(
                keyed.mapInArrow(
                    lambda batches: index_bc.value.search(batches), _MATCHES_SCHEMA
                )
            )
        finally:
            index_bc.destroy()

    matches = union_all(search_block(block_id) for block_id in range(n_blocks))
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    contaminated = find_leaks(docs, benchmark, **options).select("doc_id", "text_hash")
    keyed = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    return anti_join(keyed, contaminated).select("row.*")


class _SizePartition:
    """MinHash index over similarly sized items with at most ``max_shingles`` shingles each."""

    def __init__(
        self,
        shingle_sets: RaggedArray,
        items: np.ndarray,
        max_shingles: int,
        threshold: float,
        miss_rate: float,
    ):
        sizes = shingle_sets.sizes[items]
        self.window = 2 * max_shingles
        collision_prob = threshold * sizes.min() / (sizes.min() + self.window)
        self.samples = sketches.trials_needed(collision_prob, miss_rate)
        item_shingles = shingle_sets.values[
            concat_ranges(shingle_sets.bounds[items], sizes)
        ]
        min_hashes = sketches.min_hashes(
            item_shingles, arrays.sizes_to_offsets(sizes)[:-1], self.samples
        )
        keys = self._keys(np.arange(self.samples), min_hashes).ravel()
        order = np.argsort(keys)
        self.keys, self.items = keys[order], items[order // self.samples]
        self.may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self.may_hold[min_hashes % len(self.may_hold)] = True

    def candidates(self, shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each document with a MinHash collision, and its candidate item indices."""
        window_counts = -(-shingles.sizes // self.window)
        doc_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = shingles.bounds[doc_indices] + self.window * concat_ranges(
            0, window_counts
        )
        min_hashes = sketches.min_hashes(
            shingles.values, starts, self.samples
        ).T.ravel()
        filter_hits = np.flatnonzero(
            self.may_hold.take(min_hashes & (len(self.may_hold) - 1))
        )
        sample_idx, window_idx = np.divmod(filter_hits, max(len(starts), 1))
        key_idx = arrays.find_in_sorted(
            self.keys, self._keys(sample_idx, min_hashes[filter_hits])
        )
        hits = np.unique(
            doc_indices[window_idx[key_idx >= 0]] * len(self.keys)
            + key_idx[key_idx >= 0]
        )
        doc_indices, key_idx = np.divmod(hits, len(self.keys))
        hits_by_doc = RaggedArray(key_idx, arrays.run_offsets(doc_indices))
        for i, doc_idx in enumerate(doc_indices[hits_by_doc.bounds[:-1]]):
            run_starts = hits_by_doc.at(i)
            counts = (
                np.searchsorted(self.keys, self.keys[run_starts], side="right")
                - run_starts
            )
            yield doc_idx, np.unique(self.items[concat_ranges(run_starts, counts)])

    @staticmethod
    def _keys(sample_idx: np.ndarray, min_hashes: np.ndarray) -> np.ndarray:
        return (sample_idx << 32) + min_hashes


class _BenchmarkIndex:
    """Index over one block of items: their shingle sets, partitioned by size in powers of two."""

    def __init__(
        self, items: pa.Table, shingle_words: int, threshold: float, miss_rate: float
    ):
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.item_ids = items["item_id"].combine_chunks()
        self.sets = arrays.sort_and_deduplicate(self._shingles(items["text"]))
        self.sizes = self.sets.sizes
        nonempty_idx = np.flatnonzero(self.sizes)
        exponents = np.ceil(
            np.log2(np.maximum(self.sizes[nonempty_idx], _MIN_PARTITION_SHINGLES))
        ).astype(int)
        self.partitions = [
            _SizePartition(
                self.sets,
                nonempty_idx[exponents == exponent],
                1 << exponent,
                threshold,
                miss_rate,
            )
            for exponent in np.unique(exponents).tolist()
        ]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in arrays.iter_chunks(batches):
            shingles = self._shingles(docs["text"])
            matches = [
                self._verify(doc_idx, shingles.at(doc_idx), items)
                for partition in self.partitions
                for doc_idx, items in partition.candidates(shingles)
            ]
            doc_indices, items, shared_counts = np.hstack(
                [np.empty((3, 0), np.int64), *matches]
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "text_hash": docs["text_hash"].take(doc_indices),
                    "item_id": self.item_ids.take(items),
                    "item_shingles": self.sizes[items],
                    "shared_shingles": shared_counts,
                }
            )

    def _verify(
        self, doc_idx: int, doc_shingles: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Keep the candidate items whose exact containment meets the threshold.

        Returns a 3-row matrix of document indices, item indices and shared shingle counts.
        """
        sizes = self.sizes[items]
        item_shingles = self.sets.values[concat_ranges(self.sets.bounds[items], sizes)]
        is_shared = arrays.find_in_sorted(np.sort(doc_shingles), item_shingles) >= 0
        shared_counts = RaggedArray(is_shared, arrays.sizes_to_offsets(sizes)).sums()
        matches = np.stack([np.full(len(items), doc_idx), items, shared_counts])
        return matches[:, shared_counts / sizes >= self.threshold]

    def _shingles(self, texts: arrays.Texts) -> RaggedArray:
        word_hashes = arrays.word_spans(pc.utf8_lower(texts)).hashes()
        return arrays.shingles(word_hashes, self.shingle_words)
