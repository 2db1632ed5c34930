"""Near-duplicate clustering using MinHash LSH, odd sketches and exact Jaccard verification.

1. Compute band hashes and an odd sketch for each document. Documents with identical shingle sets
   are linked directly, and only the one with the smallest ID continues to the next steps.
2. Documents that share a band hash are candidates. Buckets around the same documents are assigned
   to one logical partition (``home``), so a document is shuffled to a few partitions rather than
   once per band.
3. Each partition is processed in tiles of bounded size. Sketches prune pairs before any text is
   shuffled, the remaining pairs are verified on the full shingle sets, and each tile emits a
   spanning forest rather than all matching pairs.
4. A partition with multiple tiles first gets two random tilings, which connects a large cluster at
   linear cost. Only the documents outside its largest component are then compared against every
   tile, so no candidate pair that could still merge two components is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm import arrays, sketches
from matchmart.llm.arrays import RaggedArray
from matchmart.llm.blocks import Blocks, Tally, map_groups
from matchmart.llm.selection import semi_join, anti_join
from matchmart.operators.components import (
    distributed_connected_components,
    connected_components,
)
from matchmart.operators.groups import find_hot_keys
from matchmart.operators.lookups import lookup
from matchmart.sources.scratch import materialize

# Prune a pair only if its estimated similarity is this many standard deviations below threshold.
_SAFETY_DEVIATIONS = 6
# A document uses one extra tile slot per this many shingles.
_SHINGLES_PER_SLOT = 2000

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands binary, sketch binary"
)
_CANDIDATES_SCHEMA = (
    "doc_id long, n_shingles long, bands binary, sketch binary, leaders array<long>"
)
_EDGES_SCHEMA = "home long, a long, b long"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_hashes: int = 384,
    false_negative_rate: float = 1e-6,
    tile_size: int = 512,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` in its connected component) and ``kept`` (true if that ID is its own). Every edge is
    verified on the full shingle sets. A pair exactly at the threshold shares no band with
    probability at most ``false_negative_rate``. ``tile_size`` is the approximate number of
    documents compared at a time and does not affect the result.

    Words are split on ASCII whitespace, A to Z are lowercased, and shingles are identified by
    64-bit hashes. A text shorter than ``shingle_words`` forms one shingle. Null texts and texts
    without words have no shingles and never match, nor do rows with a null ``doc_id``. Long texts
    are not truncated. Rows with the same ``doc_id`` are treated as one document with the union of
    their edges. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    band_shape = sketches.band_shape(threshold, num_hashes, false_negative_rate)
    matcher = _Matcher(shingle_words, Fraction(str(threshold)), num_hashes, *band_shape)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    doc_sketches = materialize(docs.mapInArrow(matcher.sketch, _SKETCH_SCHEMA))
    valid_sketches = doc_sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    candidates = materialize(_find_candidates(valid_sketches, matcher))
    texts = materialize(
        semi_join(docs.filter("text IS NOT NULL"), candidates.select("doc_id"))
    )
    members = materialize(_assign_partitions(candidates, tile_size))

    def find_edges(tile_rows: DataFrame) -> DataFrame:
        with_sketches = lookup(
            tile_rows, candidates.select("doc_id", "bands", "sketch"), ["doc_id"]
        )
        prefiltered = map_groups(
            with_sketches, "bands", matcher.screen, with_sketches.schema.toDDL()
        )
        return map_groups(
            lookup(prefiltered, texts, ["doc_id"]), "text", matcher.link, _EDGES_SCHEMA
        )

    edges = find_edges(_assign_initial_tiles(members))
    multi_tile_members = members.filter("tiles > 1")
    if not multi_tile_members.isEmpty():
        components = materialize(
            connected_components(
                edges, "home", find_hot_keys(multi_tile_members, ["home"])
            )
        )
        edges = find_edges(
            _assign_unmatched_tiles(multi_tile_members, components, tile_size)
        ).union(components)

    components = distributed_connected_components(
        edges.drop("home").union(_exact_duplicate_edges(valid_sketches))
    )
    labelled = lookup(
        doc_sketches.select("doc_id", "n_shingles"),
        components,
        {"doc_id": "node"},
        "left",
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the documents kept by ``group_near_duplicates``, with all their columns."""
    clusters = group_near_duplicates(docs, **options)
    return anti_join(docs, materialize(clusters.filter("NOT kept").select("doc_id")))


def _exact_duplicate_edges(doc_sketches: DataFrame) -> DataFrame:
    canonical_ids = doc_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("b"), F.count("*").alias("n")
    )
    duplicates = lookup(
        doc_sketches.selectExpr("doc_id AS a", "digest"),
        canonical_ids.filter("n > 1"),
        ["digest"],
    )
    return duplicates.select("a", "b")


def _find_candidates(doc_sketches: DataFrame, matcher: "_Matcher") -> DataFrame:
    """Deduplicate by shingle set and return the documents that share an LSH bucket with another.

    ``leaders`` holds the smallest ``doc_id`` of each of the document's shared buckets.
    """
    deduplicated = doc_sketches.groupBy("digest", "n_shingles", "bands", "sketch").agg(
        F.min("doc_id").alias("doc_id")
    )
    rows = deduplicated.select("doc_id", "n_shingles", "bands", "sketch")
    blocks = Blocks(rows, ["doc_id", "bands"], doc_sketches.count() * matcher.bands * 8)

    def count_buckets(block: pa.Table) -> Tally:
        band_keys = arrays.binary_as_rows(block["bands"])
        doc_ids = np.repeat(block["doc_id"].to_numpy(), band_keys.shape[1])
        return Tally(band_keys.ravel(), np.ones_like(doc_ids), doc_ids)

    def add_bucket_leaders(block: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        shared_buckets = Tally.unpack(bucket_counts)
        band_keys = arrays.binary_as_rows(block["bands"])
        indices = shared_buckets.find(band_keys.ravel()).reshape(band_keys.shape)
        matches = RaggedArray(
            shared_buckets.tags[indices[indices >= 0]],
            arrays.sizes_to_offsets((indices >= 0).sum(1)),
        )
        leaders = arrays.sort_and_deduplicate(matches)
        leaders_col = pa.ListArray.from_arrays(leaders.bounds, leaders.values)
        return (
            block.drop_columns("block")
            .append_column("leaders", leaders_col)
            .filter(matches.sizes > 0)
        )

    return blocks.visit(
        add_bucket_leaders,
        _CANDIDATES_SCHEMA,
        blocks.recurring(count_buckets, min_count=2),
    )


def _assign_partitions(candidates: DataFrame, tile_size: int) -> DataFrame:
    """Assign each bucket to one partition, keyed by the smallest ID in its leader's ``leaders``."""
    slots = (1 + F.col("n_shingles") / _SHINGLES_PER_SLOT).cast("long").alias("places")
    doc_leaders = candidates.select(
        "doc_id", slots, F.explode("leaders").alias("leader")
    )
    leader_partitions = candidates.selectExpr(
        "doc_id AS leader", "array_min(leaders) AS home"
    )
    members = (
        lookup(doc_leaders, leader_partitions, ["leader"])
        .select("home", "doc_id", "places")
        .distinct()
    )
    tile_counts = members.groupBy("home").agg(_tile_count(tile_size).alias("tiles"))
    return lookup(members, tile_counts, ["home"], match_nulls=True)


def _tile_count(tile_size: int) -> Column:
    return F.least(F.ceil(F.sum("places") / tile_size), F.count("*"))


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign a single tile to small partitions and two independent tilings to larger ones."""
    tiled = members.withColumn(
        "tiling", F.explode(F.expr("sequence(1, least(tiles, 2))"))
    )
    return tiled.selectExpr(
        "xxhash64(home, tiling, pmod(xxhash64(tiling, doc_id), tiles)) AS group",
        "home",
        "doc_id",
        "doc_id AS label",
        "true AS searches",
    )


def _assign_unmatched_tiles(
    members: DataFrame, components: DataFrame, tile_size: int
) -> DataFrame:
    """Tile the documents outside a partition's largest component and pair them with every tile."""
    labelled = lookup(members, components, {"home": "home", "doc_id": "node"}, "left")
    labelled = materialize(
        labelled.withColumn("label", F.coalesce("component", "doc_id"))
    )
    component_sizes = labelled.groupBy("home", "label").agg(
        F.sum("places").alias("places")
    )
    partition_stats = component_sizes.groupBy("home").agg(
        F.expr("max(struct(places, label)).label AS largest"),
        F.ceil((F.sum("places") - F.max("places")) / tile_size).alias("stray_tiles"),
    )
    unresolved = lookup(labelled, partition_stats.filter("stray_tiles > 0"), ["home"])

    def assign_tile_pairs(
        df: DataFrame, probe_tile_expr: str, tile_expr: str, is_probe: bool
    ) -> DataFrame:
        return df.selectExpr(
            "*", f"{probe_tile_expr} AS i", f"{tile_expr} AS j"
        ).selectExpr(
            "xxhash64(home, i, j) AS group",
            "home",
            "doc_id",
            "label",
            f"{is_probe} AS searches",
        )

    hashed_tile = "pmod(xxhash64(doc_id), {})".format
    all_tiles = "explode(sequence(0L, {} - 1))".format
    probes = assign_tile_pairs(
        unresolved.filter("label <> largest"),
        hashed_tile("stray_tiles"),
        all_tiles("tiles"),
        True,
    )
    return probes.union(
        assign_tile_pairs(
            unresolved, all_tiles("stray_tiles"), hashed_tile("tiles"), False
        )
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side logic for sketching texts and matching documents within tiles."""

    shingle_words: int
    threshold: Fraction
    samples: int
    bands: int
    band_width: int

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in arrays.iter_chunks(batches):
            shingles = self._sets(docs["text"])
            signatures = np.zeros((len(docs), self.samples), np.uint32)
            starts = shingles.bounds[:-1][shingles.sizes > 0]
            signatures[shingles.sizes > 0] = sketches.min_hashes(
                shingles.values, starts, self.samples
            )
            checksums = [
                shingles.sums(),
                RaggedArray(arrays.mix64(shingles.values), shingles.bounds).sums(),
            ]
            band_keys = sketches.band_hashes(signatures, self.bands, self.band_width)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_shingles": shingles.sizes,
                    "digest": arrays.rows_as_binary(np.column_stack(checksums)),
                    "bands": arrays.rows_as_binary(band_keys),
                    "sketch": arrays.rows_as_binary(sketches.odd_sketches(signatures)),
                }
            )

    def screen(self, tile_rows: pa.Table) -> pa.Table:
        """Return the rows with a likely match in their tile. Only these need their text joined."""
        has_candidate = np.zeros(len(tile_rows), bool)
        for _, probe, candidates in self._likely_partners(
            tile_rows, tile_rows["label"].to_numpy()
        ):
            has_candidate[probe] = has_candidate[candidates] = True
        return tile_rows.filter(has_candidate)

    def link(self, tile_rows: pa.Table) -> pa.Table:
        """Merge the labels of verified matches and return edges from old labels to new ones."""
        shingles = self._sets(tile_rows["text"])
        shingle_ids = RaggedArray(
            pc.dictionary_encode(shingles.values).indices.to_numpy(), shingles.bounds
        )
        in_probe = np.zeros(len(shingles.values), bool)
        sizes = shingles.sizes
        old_labels = tile_rows["label"].to_numpy()
        labels = old_labels.copy()
        for tile, probe, candidates in self._likely_partners(tile_rows, labels):
            in_probe[shingle_ids.at(probe)] = True
            candidate_shingles = shingle_ids.values[
                arrays.concat_ranges(shingles.bounds[candidates], sizes[candidates])
            ]
            intersection = RaggedArray(
                in_probe[candidate_shingles], arrays.sizes_to_offsets(sizes[candidates])
            ).sums()
            in_probe[shingle_ids.at(probe)] = False
            union = sizes[probe] + sizes[candidates] - intersection
            is_match = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            if is_match.any():
                matched_labels = np.append(labels[candidates[is_match]], labels[probe])
                labels[tile][
                    np.isin(labels[tile], matched_labels)
                ] = matched_labels.min()
        return pa.table(
            {"home": tile_rows["home"], "a": old_labels, "b": labels}
        ).filter(old_labels != labels)

    def _sets(self, texts: arrays.Texts) -> RaggedArray:
        word_hashes = arrays.whitespace_token_spans(pc.ascii_lower(texts)).hashes()
        return arrays.sort_and_deduplicate(
            arrays.shingles(word_hashes, self.shingle_words, short_as_one=True)
        )

    def _likely_partners(
        self, tile_rows: pa.Table, labels: np.ndarray
    ) -> Iterator[tuple[slice, int, np.ndarray]]:
        """Yield the tile, row index and candidate indices for each probe row with candidates.

        Candidates are rows in the same tile with a different label, a shared band and a similar
        sketch. Labels are read lazily, so pairs that the caller has already merged are skipped.
        """
        bands, odd_sketches = (
            arrays.binary_as_rows(tile_rows[name]) for name in ("bands", "sketch")
        )
        stddev = sketches.similarity_stddev(float(self.threshold), self.samples)
        min_similarity = (
            float(self.threshold) - _SAFETY_DEVIATIONS * stddev - 2 / self.samples
        )
        is_probe = tile_rows["searches"].to_numpy()
        unvisited = np.ones(len(tile_rows), bool)
        for start, stop in pairwise(arrays.run_offsets(tile_rows["group"].to_numpy())):
            tile = slice(start, stop)
            for probe in start + np.flatnonzero(is_probe[tile]):
                unvisited[probe] = False
                candidates = start + np.flatnonzero(
                    unvisited[tile] & (labels[tile] != labels[probe])
                )
                if len(
                    candidates := candidates[
                        (bands[candidates] == bands[probe]).any(axis=1)
                    ]
                ):
                    similarity = sketches.estimate_similarity(
                        odd_sketches[probe], odd_sketches[candidates], self.samples
                    )
                    if len(candidates := candidates[similarity >= min_similarity]):
                        yield tile, probe, candidates
