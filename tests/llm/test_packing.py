import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchmart.llm import queries
from matchmart.llm.corpus import Corpus
from matchmart.llm.packing import assemble_sequences, pack
from matchmart.llm.tokenizing import Encoder
from tests.llm.support import (
    TextGenerator,
    documents,
    vocabulary_file,
    with_clashing_columns,
)
from tests.support import values

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [*"aZ7'. \t\n\v\x1c\x85\xa0́Σİ😀", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_file(WORDS))


@pytest.fixture(scope="module")
def by_word(tokenizer):
    return Encoder(tokenizer.to_str(), by_word=True)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=300)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_tokenizer(tokenizer, by_word, texts):
    ids = by_word.encode(pa.array(["skipped", *texts])[1:], 2)
    assert [ids.at(n).tolist() for n in range(len(texts))] == [
        encode_with_eos(tokenizer, t) for t in texts
    ]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(Tokenizer.from_file(vocabulary_file(BYTES)).to_str(), by_word=True)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_sequences_match_concatenated_documents(spark, name):
    generator = TextGenerator(3)
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    rows = [(n, generator.text(n * 3)) for n in range(20)]
    rows += [
        (30, None),
        (None, "no id"),
        (31, generator.text(5000)),
        (5, "twice"),
        (5, "twice"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).repartition(5, "doc_id")
    segments = pack(
        docs, vocabulary_file(name), end_id=2, length=48, by_word=name == WORDS
    )

    rebuilt, position = [], 0
    for segment in segments.orderBy("sequence_id", "offset").collect():
        assert (segment.sequence_id, segment.offset) == divmod(position, 48)
        assert 0 < segment.length <= 48 - segment.offset
        rebuilt += [(segment.doc_id, segment.doc_tokens, [])] * (segment.start == 0)
        assert (segment.doc_id, segment.start) == (rebuilt[-1][0], len(rebuilt[-1][2]))
        rebuilt[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
        position += segment.length
    expected = [
        (doc_id, len(ids), ids)
        for doc_id, text in rows
        for ids in [encode_with_eos(tokenizer, text)]
    ]
    assert sorted(rebuilt, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "words, last", [(10, [320, 320, 2, *[9] * 5]), (11, [320, 320, 320, 2])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last):
    segments = pack(
        documents(spark, [(7, "a " * words)]),
        vocabulary_file(WORDS),
        end_id=2,
        length=8,
    )
    first, second = (
        assemble_sequences(segments, length=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert np.frombuffer(first.ids + second.ids, "<u4").tolist() == [320] * 8 + last
    assert second.boundaries == [(0, 7, 8, words - 7)]


def test_empty_input_returns_no_segments(spark):
    assert pack(documents(spark, []), vocabulary_file(WORDS), end_id=2).isEmpty()


def test_query_computes_checksum_for_each_segment(spark, sample_folder, tokenizer):
    texts = dict(
        Corpus(spark, sample_folder).documents.select("doc_id", "text").collect()
    )
    segments = values(queries.packed_sequences(spark, sample_folder))
    for doc_id, doc_segments in groupby(segments, lambda segment: segment[0]):
        ids = np.array(encode_with_eos(tokenizer, texts.pop(doc_id)), "<u4")
        next_start = 0
        for _, start, length, checksum, doc_tokens, _, offset in doc_segments:
            assert (start, doc_tokens) == (
                next_start,
                len(ids),
            ) and offset + length <= 4096
            assert checksum == zlib.crc32(ids[start : start + length].tobytes())
            next_start += length
        assert next_start == len(ids)
    assert not texts
