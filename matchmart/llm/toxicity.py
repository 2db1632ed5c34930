"""Detect toxic passages using maximum-scoring segment search.

Each word is scored by its log-odds of occurring in toxic versus clean text. A linear scan
(Ruzzo and Tompa, 1999) finds all maximal segments of those scores. In clean text of n words, the
number of segments scoring at least S is approximately Poisson with mean K n exp(-S) (Karlin and
Altschul, 1990). This makes passages comparable across documents of different lengths. The
Karlin-Altschul sum statistic (1993) combines the passages of a document.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm import arrays, sketches
from matchmart.llm.arrays import RaggedArray
from matchmart.sources.scratch import materialize

# Match the full word first, then fall back to prefixes of these lengths to cover unseen inflections.
_STEM_BYTES = (8, 7, 6, 5, 4)
# A p-value p is calibrated to the likelihood ratio k p^(k - 1), which is k if there is no evidence.
_CALIBRATOR = 0.1
# Number of LSH bands, of two MinHash values each. Labelled texts sharing any band are deduplicated.
_COPY_BANDS = 8
_COUNTING_CHUNK_BYTES = 2 << 20

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_SCORE_SCHEMA = """
    score double, passages array<struct<start: long, stop: long, log_odds: double, e_value: double>>
"""


class Segment(NamedTuple):
    first: int
    last: int
    score: float


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in order, in time linear in the number of positive scores."""
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    positive_indices = np.flatnonzero(scores > 0)
    # Each entry: first, last, start and end prefix sums, and the nearest entry with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    candidates = zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    )
    for last, start_sum, end_sum in candidates:
        first = last
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_sum:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= end_sum:
                break
            first, _, start_sum, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((first, last, start_sum, end_sum, lower_idx))
    return [
        Segment(first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``terms`` and their ``log_odds``, with a final entry for out-of-vocabulary words.

    ``segment_rate`` is the Karlin-Altschul K, and ``prior`` is the log-odds of a document being toxic.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    segment_rate: float
    prior: float

    def judge(self, text: Column | str, max_e_value: float = 0.05) -> Column:
        """Return a struct of the text's toxicity ``score`` (0 to 1) and significant ``passages``.

        Each passage has byte offsets ``start`` and ``stop``, ``log_odds``, and an ``e_value``: the
        expected number of passages scoring at least as high in clean text of the same length. Text
        is never truncated. Text that is null or has no words gets no passages and the minimum score.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            scored_chunks = [
                self._judge(texts[chunk], max_e_value) for chunk in arrays.chunks(texts)
            ]
            return pa.concat_arrays(scored_chunks)

        return F.arrow_udf(score_batch, _SCORE_SCHEMA)(text)

    def _judge(self, texts: pa.Array, max_e_value: float) -> pa.Array:
        term_indices = _lookup_term_indices(texts, self.terms)
        scores = RaggedArray(self.log_odds[term_indices.values], term_indices.bounds)
        neg_log_p = np.zeros(len(texts))
        passages: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            RaggedArray(scores.values > 0, scores.bounds).sums()
        ).tolist():
            segments = maximal_segments(scores.at(row))
            baseline = math.log(max(self.segment_rate * len(scores.at(row)), 1))
            significant = [
                s for s in segments if baseline - s.score <= math.log(max_e_value)
            ]
            selected = significant or [max(segments, key=lambda segment: segment.score)]
            neg_log_p[row] = _neg_log_p_value(
                [segment.score - baseline for segment in selected]
            )
            if significant:
                _, starts, stops, _ = arrays.word_spans(texts[row : row + 1])
                passages[row] = [
                    (
                        starts[s.first],
                        stops[s.last],
                        s.score,
                        math.exp(baseline - s.score),
                    )
                    for s in significant
                ]
        posterior = self.prior + math.log(_CALIBRATOR) + (1 - _CALIBRATOR) * neg_log_p
        columns = [
            pa.array(1 / (1 + np.exp(-posterior))),
            pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "passages"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 100_000,
    min_g_statistic: float = 15.0,
    min_ratio: float = 8.0,
    prior_count: float = 1.0,
) -> ToxicityModel:
    """Fit word log-odds on the documents listed in ``labels`` (``doc_id``, ``toxic``).

    Uses a deterministic sample of at most ``max_examples`` labels, with near-duplicates removed.
    A word or stem gets its own score if it is at least ``min_ratio`` times as frequent in toxic
    documents and its G statistic reaches ``min_g_statistic``; the top ``max_terms`` by G statistic
    are kept. All other words share one score. Both word distributions are smoothed with Dirichlet
    priors, which together add ``prior_count`` pseudocounts to each term.

    Null labels, ids and texts are dropped, and a document with conflicting labels counts as toxic.
    Other columns are ignored. If either class is missing, no terms are learned and all scores are equal.
    """
    examples = materialize(
        _deduplicate_examples(_sample_examples(docs, labels, max_examples))
    )
    terms = _select_toxic_terms(examples, max_terms, min_g_statistic, min_ratio)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            term_indices = _lookup_term_indices(chunk["text"], terms)
            cells = (
                2 * term_indices.values + chunk["toxic"].to_numpy()[term_indices.owners]
            )
            yield pa.record_batch(
                list(np.unique_counts(cells.astype(np.int64))), ["cell", "n"]
            )

    cell_counts = (
        examples.mapInArrow(count_terms, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(terms) + 1, 2))
    counts.ravel()[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    counts += prior_count * (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    clean_probs, toxic_probs = (counts / counts.sum(axis=0)).T
    log_odds = np.log(toxic_probs / clean_probs)
    num_toxic, num_docs = examples.selectExpr("count_if(toxic = 1)", "count(*)").first()
    prior = math.log((num_toxic + 0.5) / (num_docs - num_toxic + 0.5))
    # For true log-odds, the negated mean score per clean word is an upper bound on K.
    return ToxicityModel(
        terms, log_odds, segment_rate=-float(clean_probs @ log_odds), prior=prior
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``passages`` for every row, including duplicates and null ids."""
    return docs.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _neg_log_p_value(normalized_scores: Sequence[float]) -> float:
    """Return the negative log probability that clean text has this many segments with this total score."""
    count = len(normalized_scores)
    total = sum(normalized_scores)
    log_factorials = math.lgamma(count + 1) + math.lgamma(count)
    log_expected = (count - 1) * math.log(max(total, 1)) - total - log_factorials
    log_expected = min(log_expected, -max(normalized_scores))
    return (
        -log_expected
        if log_expected < -30
        else -math.log(-math.expm1(-math.exp(log_expected)))
    )


def _extract_word_forms(texts: pa.Array) -> tuple[RaggedArray, list[np.ndarray]]:
    """Return word hashes and the word and stem keys, most specific first. A key of 0 means no stem."""
    words = arrays.word_spans(pc.utf8_lower(texts))
    word_hashes = words.hashes()
    return word_hashes, [
        form.view(np.int64)
        for form in (word_hashes.values, *words.prefixes(_STEM_BYTES))
    ]


def _lookup_term_indices(texts: pa.Array, terms: np.ndarray) -> RaggedArray:
    """Return the index of each word's most specific form in ``terms``, or ``len(terms)`` if absent."""
    words, forms = _extract_word_forms(texts)
    indices = pc.coalesce(*(pc.index_in(form, pa.array(terms)) for form in forms))
    return RaggedArray(indices.fill_null(len(terms)).to_numpy(), words.bounds)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    # Prefilter to about twice the sample size to keep the final sort small.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = doc_labels.filter(sample_key * doc_labels.count() <= 2 * max_examples)
    sample = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("text IS NOT NULL")
    return texts.join(F.broadcast(sample), "doc_id")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates so a repeated toxic text cannot make its harmless rare words look toxic."""

    def assign_lsh_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches):
            shingles = arrays.shingles(arrays.word_spans(chunk["text"]).hashes(), 3)
            chunk = chunk.filter(shingles.sizes > 0)
            starts = shingles.bounds[:-1][shingles.sizes > 0]
            signatures = sketches.min_hashes(shingles.values, starts, 2 * _COPY_BANDS)
            keys = sketches.band_hashes(signatures, _COPY_BANDS, 2).view(np.int64)
            keys = keys + chunk["toxic"].to_numpy()[:, None]
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), _COPY_BANDS)
            yield pa.record_batch({"doc_id": doc_ids, "bucket": keys.ravel()})

    buckets = examples.mapInArrow(assign_lsh_buckets, "doc_id long, bucket long")
    buckets_with_min_id = buckets.withColumn(
        "first", F.min("doc_id").over(Window.partitionBy("bucket"))
    )
    duplicate_ids = (
        buckets_with_min_id.filter("doc_id > first").select("doc_id").distinct()
    )
    # Both the buckets and the broadcast ids are bounded by the sample size.
    return examples.join(F.broadcast(duplicate_ids), "doc_id", "left_anti")


def _select_toxic_terms(
    examples: DataFrame, max_terms: int, min_g_statistic: float, min_ratio: float
) -> np.ndarray:
    """Select word forms overrepresented in toxic documents, counting each word once per document."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, _COUNTING_CHUNK_BYTES):
            words, forms = _extract_word_forms(chunk["text"])
            _, first_indices = np.unique(
                arrays.hash_combine(words.values, words.owners), return_index=True
            )
            labels = np.tile(
                chunk["toxic"].to_numpy()[words.owners[first_indices]], len(forms)
            )
            encoded_terms = pc.dictionary_encode(
                np.concatenate([form[first_indices] for form in forms])
            )
            cells = 2 * encoded_terms.indices.to_numpy() + labels
            cell_counts = np.bincount(
                cells, minlength=2 * len(encoded_terms.dictionary)
            ).reshape(-1, 2)
            yield pa.record_batch(
                [encoded_terms.dictionary, *cell_counts.T], ["term", "clean", "toxic"]
            )

    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "term long, clean long, toxic long"
    ).filter("term <> 0")
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    counts = materialize(counts)
    total_toxic, total_clean = counts.selectExpr("sum(toxic)", "sum(clean)").first()
    if not total_toxic or not total_clean:
        return np.empty(0, np.int64)
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_share = total_toxic / (total_toxic + total_clean)
    g_statistic = 2 * sum(
        F.coalesce(
            observed * F.log(observed / ((toxic + clean) * expected_share)), F.lit(0)
        )
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    meets_min_ratio = toxic / total_toxic >= clean * (min_ratio / total_clean)
    ranked_terms = counts.filter(
        meets_min_ratio & (g_statistic >= min_g_statistic)
    ).orderBy(g_statistic.desc(), "term")
    return ranked_terms.limit(max_terms).select("term").toArrow()["term"].to_numpy()
