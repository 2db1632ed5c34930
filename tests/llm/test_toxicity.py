import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import queries
from matchmart.llm.corpus import Corpus
from matchmart.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm.support import TextGenerator, documents, with_clashing_columns
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Nonsense words used in place of real insults.
INSULTS = ["zorfwax", "zorfwaxy", "quux", "vexj"]


def reference_maximal_segments(scores, start, stop):
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides."""
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (a, b - 1, sum(scores[a:b]))
    return [
        *reference_maximal_segments(scores, start, a),
        best,
        *reference_maximal_segments(scores, b, stop),
    ]


@settings(max_examples=400)
@given(st.lists(st.integers(-6, 6), max_size=18))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(2)
    clean = [(n, generator.text(80)) for n in range(300)]
    toxic = [
        (
            n,
            " ".join(
                [
                    generator.text(40),
                    *generator.random.sample(INSULTS, 3),
                    generator.text(40),
                ]
            ),
        )
        for n in range(300, 340)
    ]
    base_text = f"quux vexj {generator.text(200)} cwcwc jyjyj"
    toxic += [(n, generator.edited(base_text, 1)) for n in range(400, 460)]
    labels = [(n, int(n >= 300)) for n, _ in clean + toxic] + [
        (None, 1),
        (0, None),
        (500, 1),
    ]
    docs_df = documents(spark, [*clean, *toxic, (500, None), (None, "x")])
    return fit_toxicity(
        with_clashing_columns(docs_df), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_returns_offsets_of_all_toxic_passages_in_long_text(spark, model):
    generator = TextGenerator(2)
    text = f"{generator.text(30_000)} Quux, vexj zorfwax! {generator.text(30_000)} ZORFWAXY vexj quux"
    ((_, score, passages),) = score_toxicity(
        documents(spark, [(1, text)]), model
    ).collect()
    assert score > 0.9
    actual = [text.encode()[passage.start : passage.stop] for passage in passages]
    assert actual == [b"Quux, vexj zorfwax", b"ZORFWAXY vexj quux"]


def test_clean_and_empty_texts_score_low_despite_words_from_toxic_near_duplicates(
    spark, model
):
    rows = [
        (1, TextGenerator(2).text(50_000)),
        (2, "cwcwc jyjyj cwcwc"),
        (3, None),
        *[(None, "")] * 2,
    ]
    scored = score_toxicity(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert len(scored) == 5 and all(
        0 < row.score < 0.1 and not row.passages for row in scored
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, [(1, "one two three four"), (2, "five"), (3, None)])
    constant_model = fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert len(set(values(score_toxicity(docs_df, constant_model), "score"))) == 1
    assert score_toxicity(documents(spark, []), constant_model).isEmpty()


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root):
    folder = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, folder).join(
        Corpus(spark, folder).labels, "doc_id"
    )
    precision, recall = (
        predictions_df.filter("held_out")
        .selectExpr(
            "sum(predicted * toxic) / sum(predicted)",
            "sum(predicted * toxic) / sum(toxic)",
        )
        .first()
    )
    # Allow for label noise: 5% of the toxic labels are on junk text with no toxic words.
    assert precision >= 0.95 and recall >= 0.95
