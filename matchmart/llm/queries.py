"""Queries that apply each operator to a corpus folder with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import packing, toxicity
from matchmart.llm.corpus import Corpus
from matchmart.llm.decontamination import find_leaks
from matchmart.llm.line_templates import drop_recurring_lines
from matchmart.llm.near_duplicates import group_near_duplicates
from matchmart.llm.quality import assess_quality
from matchmart.llm.repeats import remove_duplicate_substrings
from matchmart.llm.sharding import shuffle_into_shards

TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096
NUM_SHARDS = 8


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on removing 50-byte substrings seen in earlier documents."""
    return remove_duplicate_substrings(
        Corpus(spark, folder).documents, min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    corpus = Corpus(spark, folder)
    return toxicity.score_toxicity(corpus.documents, toxicity_model(corpus)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(Corpus(spark, folder).documents).drop("ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    base_failed = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
    return assess_quality(Corpus(spark, folder).documents).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"{base_failed} AS base_failed",
        f"kept AND NOT {base_failed} AS kept",
        "array_join(failed, ',') AS failed_rules",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document without the lines whose template recurs across the corpus."""
    docs = Corpus(spark, folder).documents.select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle with balanced row counts."""
    docs = Corpus(spark, folder).documents.select("doc_id", "text")
    text_bytes = "CAST(coalesce(text, '') AS binary)"
    return shuffle_into_shards(docs, NUM_SHARDS).selectExpr(
        "doc_id",
        f"length({text_bytes}) + 1L AS size",
        f"crc32({text_bytes}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    return group_near_duplicates(
        Corpus(spark, folder).documents, shingle_words=3, threshold=0.85
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and the overlap."""
    corpus = Corpus(spark, folder)
    return find_leaks(corpus.documents, corpus.benchmark).drop("text_hash")


def toxicity_model(corpus: Corpus) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding a fixed 25% holdout set."""
    return toxicity.fit_toxicity(
        corpus.documents, corpus.labels.filter(~_is_held_out())
    )


def pack_documents(docs: DataFrame, vocabulary_folder: str | None = None) -> DataFrame:
    """Pack documents with production settings, returning segments with ``ids`` and their CRC32."""
    path = vocabulary_path(vocabulary_folder)
    return packing.pack(
        docs, path, EOS_TOKEN_ID, SEQUENCE_LENGTH, by_word=True
    ).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


def vocabulary_path(folder: str | None = None) -> str:
    """Return the production vocabulary path in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
