from fractions import Fraction
from itertools import combinations

import pytest

from matchmart.llm import queries
from matchmart.llm.corpus import Corpus
from matchmart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    WORD,
    TextGenerator,
    documents,
    shingle_set,
    with_clashing_columns,
)
from tests.support import values


def brute_force(rows, width, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").encode().lower().decode())
        shingles[doc_id] = (
            shingle_set(words, min(width, len(words))) if words else set()
        )
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(threshold) * len(
            shingles[a] | shingles[b]
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def make_near_duplicate_corpus():
    """Build a large cluster with many near-threshold texts, an edit chain and unrelated texts."""
    generator = TextGenerator(10)
    original = generator.text(150)
    chain = [generator.text(100)]
    passage = generator.text(100)
    while len(chain) < 25:
        chain.append(generator.edited(chain[-1], 2))
    texts = [generator.edited(original, n % 8) for n in range(120)] + chain
    texts += [f"{passage} {generator.text(25)}" for _ in range(20)]
    texts += [None, "", " ", "Two Words", "two\twords", "É", "é"]
    texts += [generator.text(n) for n in range(9)]
    generator.random.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize("tile_size", [512, 6])
def test_matches_brute_force_with_and_without_tiling(spark, tile_size):
    rows = make_near_duplicate_corpus()
    groups = group_near_duplicates(documents(spark, rows), 3, 0.85, tile_size=tile_size)
    assert values(groups) == brute_force(rows, 3, "0.85")


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(200)]
    generator = TextGenerator(11)
    prefix = generator.text(40_000)
    texts = [words[:100], words[:85], words[100:], words[100:184]]
    rows = [
        *enumerate(map(" ".join, texts)),
        (4, prefix),
        (5, f"{prefix} {' '.join(words * 3)}"),
    ]
    rows.append((6, prefix + "".join(f" v{n}" for n in range(2000))))
    groups = group_near_duplicates(
        documents(spark, rows), shingle_words=1, threshold=0.85
    )
    assert [label for _, label in values(groups, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_deduplication_keeps_lowest_doc_id_per_group_and_all_columns(spark):
    generator = TextGenerator(12)
    text = generator.text(200)
    other = generator.text(200)
    rows = [
        (2, text),
        (2, text),
        (3, generator.edited(text, 1)),
        (3, other),
        (4, other),
        (None, text),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (5, None), (6, None)]))
    assert values(drop_near_duplicates(docs)) == values(
        docs.filter("nvl(doc_id, 0) NOT IN (3, 4)")
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_folder):
    rows = Corpus(spark, sample_folder).documents.select("doc_id", "text").collect()
    groups = queries.near_duplicate_groups(spark, sample_folder)
    assert values(groups) == brute_force(rows, 3, "0.85")
