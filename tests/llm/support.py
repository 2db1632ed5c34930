"""Synthetic text and pure-Python reference implementations for the corpus tests."""

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Doc = tuple[int | None, str | None]

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally and that may collide with input columns.
CLASHING_NAMES = (
    "block group row part ticket rank score label kept _lookup1 text_hash".split()
)


class TextGenerator:
    """Generate reproducible synthetic text from a fixed seed."""

    def __init__(self, seed: int = 0, vocabulary: int = 3000):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(
                self.random.choices("abdeghiklmnoprstuéß", k=self.random.randint(2, 10))
            )
            for _ in range(vocabulary)
        ]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, k=count)

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in (*CLASHING_NAMES, "odd.name")})


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }
