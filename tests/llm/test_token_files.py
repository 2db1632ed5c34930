import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from matchmart.llm.token_files import count_tokens, write_token_files
from tests.llm.support import (
    TextGenerator,
    documents,
    vocabulary_file,
    with_clashing_columns,
)
from tests.support import sort_rows, values

END_OF_TEXT = 49407
FILES = {
    "a.bin": [1, 2, 9, 9, *[3] * 40, 9],
    "b%20c.bin": [9, 4, 4, 4, 4, 4],
    "empty.bin": [],
    "open.bin": [9 << 8, 5, 5],
}


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u2", 4), (">u4", 1000)]
)
def test_documents_span_blocks_but_not_files(spark, tmp_path, id_type, block_tokens):
    for name, token_ids in FILES.items():
        np.array(token_ids, id_type).tofile(tmp_path / name)
    counts_df = count_tokens(spark, str(tmp_path), 9, id_type, block_tokens)
    assert values(
        counts_df, "substring_index(file, '/', -1)", *counts_df.columns[1:]
    ) == [
        ("a.bin", 0, 0, 2, True),
        ("a.bin", 1, 3, 0, True),
        ("a.bin", 2, 4, 40, True),
        ("b%20c.bin", 0, 0, 0, True),
        ("b%20c.bin", 1, 1, 5, False),
        ("open.bin", 0, 0, 3, False),
    ]


def test_count_tokens_handles_empty_folder_and_rejects_invalid_input(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 9).isEmpty()
    (tmp_path / "cut.bin").write_bytes(b"\1\0\2")
    with pytest.raises(PythonException, match="ends within an id"):
        count_tokens(spark, str(tmp_path), 9)
    with pytest.raises(ValueError, match="does not fit"):
        count_tokens(spark, str(tmp_path), 70_000)


def test_written_token_counts_match_tokenizer(spark, tmp_path):
    generator = TextGenerator(4)
    vocab_path = vocabulary_file("word_bpe_49k.json")
    folder = f"{tmp_path}/to kens"
    rows = [(n, generator.text(n * n)) for n in range(30)]
    rows += [(40, None), (None, "a <|endoftext|> b"), (3, "twice"), (3, "twice")]
    docs_df = with_clashing_columns(documents(spark, rows)).repartition(3)
    locations_df = write_token_files(
        docs_df, folder, vocab_path, END_OF_TEXT, by_word=True
    )
    counts_df = count_tokens(spark, folder, END_OF_TEXT, block_tokens=500)

    tokenizer = Tokenizer.from_file(vocab_path)
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows
    ]
    joined_df = counts_df.join(locations_df, ["file", "ordinal"], "full")
    assert values(joined_df, "doc_id", "n_tokens") == sort_rows(expected)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, folder, vocab_path, END_OF_TEXT)


def test_rejects_separator_that_occurs_in_tokenized_text(spark, tmp_path):
    vocab_path = vocabulary_file("word_bpe_49k.json")
    with pytest.raises(PythonException, match="holds the separator"):
        write_token_files(
            documents(spark, [(1, "a")]), str(tmp_path), vocab_path, separator=320
        )
