"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matchmart.llm import arrays
from matchmart.llm.arrays import RaggedArray
from matchmart.llm.sharing import broadcast_with_code

ID_TYPE = np.dtype("<u4")
# Larger chunks contain fewer distinct words per byte.
CHUNK_BYTES = 2 << 20

_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 200
_EMPTY_WORD_CACHE = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()


def broadcast_encoder(spark: SparkSession, path: str, **options: bool) -> Broadcast:
    """Broadcast an ``Encoder`` to all workers. Only the driver needs the vocabulary file."""
    return broadcast_with_code(
        spark, Encoder(Path(path).read_text(encoding="utf-8"), **options)
    )


class Encoder:
    """Encodes texts exactly as the tokenizer does, without added special tokens or truncation.

    With ``by_word``, each distinct word is encoded once and cached, which is much faster. This
    requires a tokenizer that splits on whitespace and discards it; others raise ``ValueError``.
    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, vocabulary: str, by_word: bool = False, plain_specials: bool = False
    ):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._plain_specials = plain_specials
        self._known = _EMPTY_WORD_CACHE
        probe = " It's  two\twords,\r\n42 "
        if by_word and self._encode([probe]) != [b"".join(self._encode(probe.split()))]:
            raise ValueError(
                "this tokenizer encodes white space, so it cannot work word by word"
            )

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return each text's token ids followed by ``end_id``. Null text is treated as empty."""
        # This setting does not survive pickling.
        self._tokenizer.encode_special_tokens = self._plain_specials
        texts = texts.fill_null("")
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            word_tokens = arrays.as_bytes(
                self._remembered(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            encoded = RaggedArray(
                word_tokens.values, word_tokens.bounds[words.offsets.to_numpy()]
            )
        else:
            encoded = arrays.as_bytes(
                pa.array(self._encode(texts.to_pylist()), pa.large_binary())
            )
        offsets = encoded.bounds // ID_TYPE.itemsize
        ids = np.insert(encoded.values.view(ID_TYPE), offsets[1:], end_id)
        return RaggedArray(ids, offsets + np.arange(len(offsets)))

    def _remembered(self, distinct_words: pa.Array) -> pa.ChunkedArray:
        """Return each word's token ids, encoding only the cache misses."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = _EMPTY_WORD_CACHE
        indices = pc.index_in(self._known["word"], distinct_words)
        hit_indices = indices.drop_null().to_numpy()
        is_miss = np.ones(len(distinct_words), bool)
        is_miss[hit_indices] = False
        new_words = distinct_words.filter(is_miss)
        new_entries = pa.table(
            [new_words, self._encode_words(new_words)], schema=_EMPTY_WORD_CACHE.schema
        )
        entries = pa.concat_tables(
            [self._known.filter(indices.is_valid()), new_entries]
        )
        self._known = pa.concat_tables([self._known, new_entries])
        return entries["ids"].take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = []
        offsets = [[0]]
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            tokens = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets.append(
                len(ids) + np.searchsorted(tokens.word_ids, np.arange(len(batch)) + 1)
            )
            ids += tokens.ids
        return arrays.as_binary(
            RaggedArray(np.array(ids, ID_TYPE), np.concatenate(offsets))
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        return [
            np.array(encode(t, add_special_tokens=False).ids, ID_TYPE).tobytes()
            for t in texts
        ]
