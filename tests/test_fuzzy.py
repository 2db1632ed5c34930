"""Tests for fuzzy matching. The misspelled names are synthetic."""

from random import Random

import pytest

from matchmart.operators.fuzzy import find_fuzzy_matches
from matchmart.quality import queries
from tests.support import make_df, values


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_finds_all_matches_regardless_of_name_segmentation(spark):
    rng = Random(5)

    def generate_words(scope, count, lengths):
        char_lists = (rng.choices("aé🦊", k=rng.choice(lengths)) for _ in range(count))
        return {(scope, "".join(chars)) for chars in char_lists}

    texts = (
        generate_words(1, 40, range(8))
        | generate_words(2, 60, range(5, 11))
        | generate_words(3, 5, [3])
    )
    candidates = (
        generate_words(1, 25, range(7))
        | generate_words(2, 2500, [7, 8])
        | generate_words(4, 5, [3])
    )
    matches_df = find_fuzzy_matches(
        make_df(spark, "scope int, text string", texts),
        make_df(spark, "scope int, candidate string", candidates),
        ["scope"],
    )
    pair_distances = (
        (scope, text, candidate, edit_distance(text, candidate))
        for scope, text in texts
        for candidate_scope, candidate in candidates
        if scope == candidate_scope
    )
    assert values(matches_df) == sorted(
        pair for pair in pair_distances if pair[-1] <= 2
    )
