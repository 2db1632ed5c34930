import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import arrays, sketches
from matchmart.llm.blocks import Tally
from tests.llm.support import WORD, shingle_set

TEXTS = st.lists(
    st.none() | st.text("ab é\0\n\t", max_size=40) | st.text("ab", max_size=30)
)


@settings(max_examples=200)
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    hashes = arrays.whitespace_token_spans(pa.array(["skipped", *texts])[1:]).hashes()
    words_per_text = [WORD.findall(text or "") for text in texts]
    assert hashes.sizes.tolist() == [len(words) for words in words_per_text]
    all_words = [word for words in words_per_text for word in words]
    assert (
        len(set(all_words))
        == len(set(hashes.values))
        == len(set(zip(all_words, hashes.values)))
    )


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_shingle_set_sizes_match_reference(texts, width, short_as_one):
    hashes = arrays.whitespace_token_spans(pa.array(texts, pa.string())).hashes()
    shingle_sets = arrays.sort_and_deduplicate(
        arrays.shingles(hashes, width, short_as_one)
    )
    words_per_text = [WORD.findall(text or "") for text in texts]
    expected = [
        len(shingle_set(words, width)) or int(short_as_one and bool(words))
        for words in words_per_text
    ]
    assert shingle_sets.sizes.tolist() == expected


def test_word_spans_split_on_common_punctuation():
    data, starts, stops, _ = arrays.word_spans(pa.array(["“Où—2 cafés?” ¿sí?", "x"]))
    words = [bytes(data[start:stop]).decode() for start, stop in zip(starts, stops)]
    assert words == ["Où", "2", "cafés", "sí", "x"]


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaaa", None, "b" * 30, "", "cc", "dddddd", "e"])
    assert list(arrays.chunks(texts, 10)) == [slice(0, 3), slice(3, 6), slice(6, 7)]


def test_tally_round_trips_and_aggregates_by_key():
    keys = np.array([2**64 - 1, 5, 2**64 - 1], np.uint64)
    packed = Tally(keys, np.array([1, 2, 3]), np.array([7, 8, -9])).pack([0, 1, 3])
    totals, group_indices = Tally.unpack(pa.table({"tally": packed})).totals()
    assert [column.tolist() for column in totals] == [[5, 2**64 - 1], [2, 4], [8, -9]]
    assert group_indices.tolist() == [1, 0, 1]
    assert totals.find(np.array([6, 5], np.uint64)).tolist() == [-1, 0]


@pytest.mark.parametrize("similarity", [0.7, 0.85, 0.95])
def test_odd_sketch_estimates_have_expected_mean_and_stddev(similarity):
    rng = np.random.default_rng(1)
    num_hashes = 384
    num_shared = round(200 * similarity)
    unions = rng.integers(0, 2**64, (300, 200), np.uint64)
    union_sigs = sketches.min_hashes(unions.ravel(), np.arange(300) * 200, num_hashes)
    subset_sigs = sketches.min_hashes(
        unions[:, :num_shared].ravel(), np.arange(300) * num_shared, num_hashes
    )
    estimates = sketches.estimate_similarity(
        *map(sketches.odd_sketches, (union_sigs, subset_sigs)), num_hashes
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    expected_stddev = sketches.similarity_stddev(similarity, num_hashes)
    assert estimates.std() == pytest.approx(expected_stddev, rel=0.2)


def test_lsh_band_width_is_maximized_within_false_negative_rate():
    bands, width = sketches.band_shape(0.85, 384, 1e-6)
    assert width == 8 and (1 - 0.85**width) ** bands <= 1e-6
    with pytest.raises(ValueError, match="too few"):
        sketches.band_shape(0.01, 16, 1e-6)
