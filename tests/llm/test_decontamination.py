import re

import pytest

from matchmart.llm import queries, selection
from matchmart.llm.corpus import Corpus
from matchmart.llm.decontamination import drop_leaks, find_leaks
from tests.llm.support import (
    TextGenerator,
    documents,
    shingle_set,
    with_clashing_columns,
)
from tests.support import make_df, sort_rows, values

ITEMS_SCHEMA = "item_id bigint, text string"
MATCH_COLUMNS = ("doc_id", "item_id", "item_shingles", "shared_shingles")


def brute_force(rows, items, threshold):
    def build_shingle_sets(pairs):
        return [
            (n, shingle_set(re.findall(r"[^\W_]+", (t or "").lower()), 5))
            for n, t in pairs
        ]

    benchmark_shingles = build_shingle_sets(set(items))
    return sort_rows(
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in build_shingle_sets(rows)
        for item_id, item_shingles in benchmark_shingles
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    )


@pytest.mark.parametrize("threshold, index_bytes", [(0.8, 1 << 20), (0.5, 4000)])
def test_matches_brute_force_for_full_truncated_and_split_items(
    spark, threshold, index_bytes
):
    generator = TextGenerator(13)
    items = [
        (n, generator.text(size))
        for n, size in enumerate([4, 5, 6, 14, 24, 40, 69, 150, 600])
    ]
    rows = []
    for n, text in items:
        words = text.split()
        midpoint = len(words) // 2
        cutoff = len(words) * 5 // 6
        rows += [
            (
                10 * n,
                f"{generator.text(300)} “{text.replace('é', 'É').replace(' ', ', ')}”.",
            ),
            (
                10 * n + 1,
                " ".join([*words[:midpoint], generator.text(2000), *words[midpoint:]]),
            ),
            (10 * n + 2, " ".join([generator.text(50), *words[:cutoff]])),
            (10 * n + 3, generator.edited(text, 2)),
        ]
    rows += [(100, f"{generator.text(100_000)} {items[3][1]}"), (101, None)]
    rows += [(None, items[4][1])] * 2
    items += [items[5], (None, items[3][1]), (20, None), (21, "")]
    docs = documents(spark, rows)
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    leaks = find_leaks(docs, benchmark, threshold=threshold, index_bytes=index_bytes)
    assert values(leaks, *MATCH_COLUMNS) == brute_force(rows, items, threshold)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_drops_only_contaminated_rows(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", max_broadcast)
    item = TextGenerator(14).text(20)
    rows = [(1, item), (1, "clean"), (None, item), (None, "clean"), (2, None)]
    docs = with_clashing_columns(documents(spark, rows))
    clean_docs = drop_leaks(
        docs, with_clashing_columns(make_df(spark, ITEMS_SCHEMA, [(1, item)]))
    )
    assert clean_docs.columns == docs.columns
    assert values(clean_docs, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
    ]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    rows = [(1, "one two three four five")]
    assert find_leaks(
        documents(spark, rows), make_df(spark, ITEMS_SCHEMA, [])
    ).isEmpty()
    assert find_leaks(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, rows)
    ).isEmpty()
    assert find_leaks(
        documents(spark, [(1, None)]), make_df(spark, ITEMS_SCHEMA, rows)
    ).isEmpty()


def test_query_matches_brute_force(spark, medium_folder):
    corpus = Corpus(spark, medium_folder)
    rows = corpus.documents.select("doc_id", "text").collect()
    leaks = values(queries.benchmark_leaks(spark, medium_folder), *MATCH_COLUMNS)
    assert leaks and leaks == brute_force(rows, corpus.benchmark.collect(), 0.5)
