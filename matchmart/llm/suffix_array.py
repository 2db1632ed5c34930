"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Suffixes are ordered by their first ``depth`` bytes only, with ties in arbitrary order. The input
is treated as zero-padded at the end.
"""

import numpy as np

from matchmart.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    concat_ranges,
    run_offsets,
)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order.

    S-type suffixes (those smaller than their successor, about half) are sorted directly. The order
    of the L-type suffixes is then induced in one scan over the first-byte buckets.
    """
    if not len(data):
        return np.empty(0, np.int64)
    is_s_type = _s_type_mask(data)
    return _induced_sort(
        data, is_s_type, _radix_sort_suffixes(data, np.flatnonzero(is_s_type), depth)
    )


def lcp_array(data: np.ndarray, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, up to ``depth`` bytes."""
    windows = sliding_uint64(data, depth)
    lcp = np.zeros(len(suffix_array), np.int32)
    still_equal = np.ones(len(suffix_array), bool)[1:]
    for offset in range(0, depth, 8):
        words = windows[offset:][suffix_array]
        diff_bits = words[1:] ^ words[:-1]
        lcp[1:] += (np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3) * still_equal
        still_equal &= diff_bits == 0
    return np.minimum(lcp, depth)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. In a run of equal bytes, the next different byte determines the type."""
    offsets = run_offsets(data)
    run_bytes = data[offsets[:-1]]
    return np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), np.diff(offsets))


def _radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes eight bytes at a time, refining only the groups that are still tied."""
    windows = sliding_uint64(data, depth)
    suffixes = suffixes[np.argsort(windows[suffixes].byteswap())]
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.int64)
    for offset in range(0, depth, 8):
        if not len(tied):
            break
        keys = windows[offset:][suffixes[tied]].byteswap()
        same_group = group_ids[1:] == group_ids[:-1]
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][same_group & (keys[1:] < keys[:-1])]] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        sorted_indices = indices[np.lexsort((keys[indices], group_ids[indices]))]
        suffixes[tied[indices]], keys[indices] = (
            suffixes[tied[sorted_indices]],
            keys[sorted_indices],
        )
        same_group &= keys[1:] == keys[:-1]
        still_tied = np.flatnonzero(
            np.append(same_group, False) | np.append(False, same_group)
        )
        tied = tied[still_tied]
        group_ids = sizes_to_offsets(~same_group)[still_tied]
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Fill the front of each bucket with the L-type predecessors of already sorted suffixes."""
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[sorted_s_suffixes], minlength=256)
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = (
        sorted_s_suffixes
    )
    bucket_heads = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def insert_predecessors(suffixes: np.ndarray) -> None:
        l_suffixes = suffixes[follows_l_type[suffixes]] - 1
        first_bytes = data[l_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = l_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    insert_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        # A run of equal bytes appends to the bucket currently being scanned.
        while scan_start < (scan_end := bucket_heads[byte]):
            insert_predecessors(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        insert_predecessors(suffix_array[scan_start : bucket_offsets[byte + 1]])
    return suffix_array
