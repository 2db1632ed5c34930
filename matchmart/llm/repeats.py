"""Exact substring deduplication across documents, using suffix arrays.

A corpus-wide suffix array is unnecessary as long as identical windows end up in the same one:

1. Each window's anchor (minimizer) is the minimum hash of its shorter substrings, so identical
   windows have the same anchor. Windows whose anchor occurs once are pruned, which eliminates most
   of a corpus.
2. A recurring anchor is partitioned by the first page of text that contains it. Adjacent windows
   with the same partition key are merged into one piece, so a duplicated passage is shuffled once,
   as a unit.
3. A suffix array and LCP array over each partition's pieces group identical windows and identify
   the first document containing each.
4. The pieces of a hot anchor are salted across many suffix arrays. The few windows that are first
   occurrences within their own suffix array are then compared with each other.

Hashes are used only for routing. Every removal is verified by comparing the actual bytes.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm import arrays
from matchmart.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    sizes_to_offsets,
    hash_combine,
    concat_ranges,
    run_offsets,
)
from matchmart.llm.blocks import Blocks, Tally, map_groups, doc_id_sort_keys
from matchmart.llm.suffix_array import lcp_array, sort_suffixes

_PAGE_BYTES = 2048
# Windows per batch when computing anchors: a multiple of the page size that fits in a CPU cache.
_STRIDE = 16 * _PAGE_BYTES
# A long run with one anchor, as in periodic text, counts as one copy per this many windows.
_WINDOWS_PER_COPY = 256

_PIECES_SCHEMA = (
    "group long, spread boolean, doc_id long, block long, start long, piece binary"
)
_FINDINGS_SCHEMA = (
    "window binary, doc_id long, block long, starts array<long>, length long"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, as byte offsets within a block."""

    anchors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, max_copies: int = 1024
) -> DataFrame:
    """Remove all bytes covered by a ``min_bytes`` substring also found under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (byte
    offsets, stop exclusive) and the ``kept`` bytes. Spans may split a multi-byte character; use
    ``make_valid_utf8`` to get text. Substrings are matched against the original input and never
    cross document boundaries. ``max_copies`` is the approximate maximum number of copies of a
    passage per suffix array and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Repeats within a document are
    kept. Rows with the same ``doc_id`` are not deduplicated against each other, and a null
    ``doc_id`` sorts last. Other columns are ignored, and empty input returns an empty result.
    """
    if min_bytes < 1 or max_copies < 1:
        raise ValueError("min_bytes and max_copies must be positive")
    blocks = Blocks.of_texts(docs.select(F.col("doc_id").cast("long"), "text"))
    # Shorter anchors are cheaper to shuffle, and a hash collision only sends an unnecessary piece.
    find_runs = partial(
        _anchor_runs, width=min_bytes, bits=min(64, 32 + blocks.count.bit_length())
    )

    def count_anchors(block: pa.Table) -> Tally:
        runs = find_runs(arrays.as_bytes(_sort_block(block)["text"]))
        page_ids = (block["block"][0].as_py() << 32) + runs.starts // _PAGE_BYTES
        return Tally(
            runs.anchors, 1 + (runs.stops - runs.starts) // _WINDOWS_PER_COPY, page_ids
        )

    def extract_pieces(block: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        block = _sort_block(block)
        texts = arrays.as_bytes(block["text"])
        return _build_pieces(
            block,
            texts,
            find_runs(texts),
            Tally.unpack(anchor_counts),
            min_bytes,
            max_copies,
        )

    pieces = blocks.visit(
        extract_pieces, _PIECES_SCHEMA, blocks.recurring(count_anchors, min_count=2)
    )
    spans = map_groups(
        pieces,
        "piece",
        partial(_find_duplicate_spans, width=min_bytes),
        _FINDINGS_SCHEMA,
    )
    return blocks.visit(_remove_spans, _RESULT_SCHEMA, _resolve_candidate_spans(spans))


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that its byte offsets are consistent across passes."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _anchor_runs(texts: RaggedArray, width: int, bits: int) -> _AnchorRuns:
    """Group all windows that fit within a text into runs that never cross a page boundary."""
    n_bytes = len(texts.values)
    uint64_windows = arrays.sliding_uint64(texts.values, width + 8)
    last_stops = np.maximum(texts.bounds[1:] - width + 1, texts.bounds[:-1])
    is_run_start = np.zeros(n_bytes + 1, bool)
    is_run_start[::_PAGE_BYTES] = is_run_start[texts.bounds] = is_run_start[
        last_stops
    ] = True
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, n_bytes, _STRIDE):
        stop = min(start + _STRIDE, n_bytes)
        min_hashes = _window_min_hashes(
            uint64_windows[start : stop + width + 8], width
        )[: stop - start]
        is_run_start[start + 1 : stop] |= min_hashes[1:] != min_hashes[:-1]
        anchors.append(min_hashes[np.flatnonzero(is_run_start[start:stop])])
    run_bounds = np.flatnonzero(is_run_start)
    within_text = run_bounds[:-1] < np.repeat(
        last_stops, np.diff(np.searchsorted(run_bounds, texts.bounds))
    )
    truncated_anchors = (
        arrays.mix64(np.concatenate(anchors)[within_text]) >> (64 - bits) << (64 - bits)
    )
    return _AnchorRuns(
        truncated_anchors, run_bounds[:-1][within_text], run_bounds[1:][within_text]
    )


def _window_min_hashes(uint64_windows: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over fixed-length substrings of up to 2/3 its width."""
    substring_length = 1 << (max(2 * width // 3, 1).bit_length() - 1)
    hashes = (
        uint64_windows & np.uint64((1 << 8 * min(substring_length, 8)) - 1)
    ) * HASH_MULTIPLIER
    hashed_bytes = 8
    while hashed_bytes < substring_length:
        hashes ^= hashes >> 29
        hashes = (
            hashes[:-hashed_bytes] * HASH_MULTIPLIER + hashes[hashed_bytes:]
        ) * HASH_MULTIPLIER
        hashed_bytes *= 2
    n_compared = 1
    while step := min(n_compared, width - substring_length + 1 - n_compared):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_compared += step
    return hashes


def _build_pieces(
    block: pa.Table,
    texts: RaggedArray,
    runs: _AnchorRuns,
    recurring_anchors: Tally,
    width: int,
    max_copies: int,
) -> pa.Table:
    """Merge runs with a recurring anchor into pieces, each keyed by its suffix array group."""
    indices = recurring_anchors.find(runs.anchors)
    starts = runs.starts[indices >= 0]
    stops = runs.stops[indices >= 0]
    _, copy_counts, partition_keys = recurring_anchors.take(indices[indices >= 0])
    # Rounding to powers of four keeps a passage in one piece even if its anchor counts vary.
    n_salts = 4 ** np.ceil(np.log2(np.maximum(copy_counts / max_copies, 1)) / 2).astype(
        np.uint64
    )
    row_indices = np.searchsorted(texts.bounds, starts, side="right") - 1
    gaps = starts - sizes_to_offsets(stops - starts)[:-1]
    piece_bounds = run_offsets(
        partition_keys, n_salts, row_indices, gaps, starts // _PAGE_BYTES
    )
    first = piece_bounds[:-1]
    last = piece_bounds[1:] - 1
    starts, lengths, n_salts = (
        starts[first],
        stops[last] - starts[first] + width - 1,
        n_salts[first],
    )
    block_id = block["block"][0].as_py()
    salt = hash_combine(starts, block_id) % n_salts
    piece_bytes = RaggedArray(
        texts.values[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
    )
    return pa.table(
        {
            "group": hash_combine(partition_keys[first], n_salts + salt).view(np.int64),
            "spread": n_salts > 1,
            "doc_id": doc_id_sort_keys(block)[row_indices[first]],
            "block": np.full(len(starts), block_id),
            "start": starts,
            "piece": arrays.as_binary(piece_bytes),
        }
    )


def _find_duplicate_spans(pieces: pa.Table, width: int) -> pa.Table:
    """Find spans seen in an earlier document and candidate windows to check across salts."""
    # Terminate each piece with a byte that never occurs in UTF-8, to keep single-byte runs short.
    text = arrays.as_bytes(pc.binary_join_element_wise(pieces["piece"], b"", b"\xff"))
    suffixes = sort_suffixes(text.values, width)
    window_ids = np.cumsum(lcp_array(text.values, suffixes, width) < width)

    is_window = np.ones(len(suffixes), bool)
    is_window[concat_ranges(text.bounds[1:] - width, np.full(len(pieces), width))] = (
        False
    )
    valid_indices = np.flatnonzero(is_window[suffixes])
    suffixes = suffixes[valid_indices]
    window_ids = window_ids[valid_indices]
    byte_to_piece = text.owners
    piece_indices = byte_to_piece[suffixes]
    doc_ids = pieces["doc_id"].to_numpy()
    block_ids = pieces["block"].to_numpy()
    bounds = run_offsets(window_ids)
    window_doc_ids = doc_ids[piece_indices]
    is_duplicate = window_doc_ids > np.repeat(
        np.minimum.reduceat(window_doc_ids, bounds[:-1]), np.diff(bounds)
    )
    offset_shifts = pieces["start"].to_numpy() - text.bounds[:-1]

    def build_span_table(
        window: pa.Array, starts: RaggedArray, lengths: np.ndarray
    ) -> pa.Table:
        source_pieces = byte_to_piece[starts.values[starts.bounds[:-1]]]
        block_offsets = starts.values + offset_shifts[byte_to_piece[starts.values]]
        return pa.table(
            {
                "window": window,
                "doc_id": doc_ids[source_pieces],
                "block": block_ids[source_pieces],
                "starts": pa.ListArray.from_arrays(starts.bounds, block_offsets),
                "length": lengths,
            }
        )

    duplicate_mask = np.zeros(len(text.values), bool)
    duplicate_mask[suffixes[is_duplicate]] = True
    _, starts, stops, _ = arrays.spans_from_mask(text, duplicate_mask)
    span_starts = RaggedArray(starts, np.arange(len(starts) + 1))
    confirmed = build_span_table(
        pa.nulls(len(starts), pa.binary()), span_starts, stops - starts + width - 1
    )

    unresolved = np.flatnonzero(
        ~is_duplicate & pieces["spread"].to_numpy()[piece_indices]
    )
    window_starts = RaggedArray(
        suffixes[unresolved],
        run_offsets(window_ids[unresolved], block_ids[piece_indices[unresolved]]),
    )
    widths = np.full(len(window_starts.sizes), width)
    window_bytes = text.values[
        concat_ranges(window_starts.values[window_starts.bounds[:-1]], widths)
    ]
    candidates = build_span_table(
        arrays.as_binary(RaggedArray(window_bytes, sizes_to_offsets(widths))),
        window_starts,
        widths,
    )
    return pa.concat_tables([confirmed, candidates])


def _resolve_candidate_spans(spans: DataFrame) -> DataFrame:
    """Keep confirmed spans, plus candidates with an earlier document in another suffix array."""
    is_confirmed = F.col("window").isNull()
    window_spec = Window.partitionBy(
        "window", F.when(is_confirmed, F.xxhash64("block", "starts"))
    )
    is_duplicate = is_confirmed | (F.col("doc_id") > F.min("doc_id").over(window_spec))
    return spans.select("block", "starts", "length", is_duplicate.alias("cut")).filter(
        "cut"
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    block = _sort_block(block)
    texts = arrays.as_bytes(block["text"])
    starts = pc.list_flatten(spans["starts"]).to_numpy()
    lengths = spans["length"].take(pc.list_parent_indices(spans["starts"])).to_numpy()
    deltas = np.zeros(len(texts.values) + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, starts + lengths, np.int32(-1))
    is_removed = np.cumsum(deltas[:-1], dtype=np.int32) > 0

    _, starts, stops, bounds = arrays.spans_from_mask(texts, is_removed)
    doc_offsets = np.repeat(texts.bounds[:-1], np.diff(bounds))
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, stops - doc_offsets], ["start", "stop"]
    )
    remaining_sizes = texts.sizes - RaggedArray(stops - starts, bounds).sums()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": texts.sizes,
            "removed": pa.ListArray.from_arrays(bounds, removed_spans),
            "kept": arrays.as_binary(
                RaggedArray(
                    texts.values[~is_removed], sizes_to_offsets(remaining_sizes)
                )
            ),
        }
    )
