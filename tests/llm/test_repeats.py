import hashlib
import math
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import queries
from matchmart.llm.corpus import Corpus
from matchmart.llm.repeats import remove_duplicate_substrings
from matchmart.llm.suffix_array import lcp_array, sort_suffixes
from tests.llm.support import TextGenerator, documents, with_clashing_columns
from tests.support import sort_rows, values


def brute_force(rows, width):
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank = {}
    for _, rank, data in texts:
        for start in range(len(data) - width + 1):
            min_rank[data[start : start + width]] = min(
                rank, min_rank.get(data[start : start + width], rank)
            )
    for doc_id, rank, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )


def make_edge_case_corpus():
    generator = TextGenerator(1)
    passage = generator.text(30)
    long_text = generator.text(900)
    rows = [
        (n, f"{generator.text(n % 3)} {passage} {generator.text(n % 4)}")
        for n in range(100, 160)
    ]
    rows += [(n, f"{'ab'[n % 2]}.{passage}!{'xyz'[n % 3]}") for n in range(200, 230)]
    rows += [(n, generator.edited(long_text, n % 7)) for n in range(-5, 5)]
    rows += [(300, "a" * 70_000), (301, "a" * 49), (302, "a" * 50)]
    rows += [(303, "abc" * 9000), (304, "bca" * 40)]
    rows += [
        (305, "\0" * 60),
        (306, "\0" * 55 + "é"),
        (307, None),
        (308, ""),
        (None, long_text),
    ]
    return [*rows, *[(400, generator.text(40) * 2)] * 2, (400, passage)]


@settings(max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 3, 255]), max_size=120), st.integers(1, 130))
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(data, depth):
    text = bytes(data) + bytes(depth)
    array = np.array(data, np.uint8)
    suffix_array = sort_suffixes(array, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(array, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("width, max_copies", [(50, 1024), (50, 2), (7, 8), (1, 1024)])
def test_matches_brute_force_across_widths_and_skew_thresholds(
    spark, width, max_copies
):
    rows = make_edge_case_corpus()
    result = remove_duplicate_substrings(
        with_clashing_columns(documents(spark, rows)), width, max_copies
    )
    assert values(result) == sort_rows(brute_force(rows, width))


def test_substrings_are_matched_on_original_text_and_never_span_documents(spark):
    rows = [(1, "abcd"), (2, "ef"), (3, "abcdef"), (4, "cdef-bcde"), (5, "wxyzwxyz")]
    assert values(
        remove_duplicate_substrings(documents(spark, rows), 4), "doc_id", "string(kept)"
    ) == [
        (1, "abcd"),
        (2, "ef"),
        (3, "ef"),
        (4, "-"),
        (5, "wxyzwxyz"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_text(spark, rows):
    assert values(remove_duplicate_substrings(documents(spark, rows))) == list(
        brute_force(rows, 50)
    )


def test_query_reports_digests_and_shuffles_texts_once(spark, sample_folder):
    rows = Corpus(spark, sample_folder).documents.select("doc_id", "text").collect()
    result = queries.repeated_passages(spark, sample_folder)
    assert values(result) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in sorted(brute_force(rows, 50))
    ]
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )
