import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchmart.llm.corpus import Corpus
from matchmart.sources.scratch import materialize
from tests.llm.support import TextGenerator, documents, with_clashing_columns
from tests.support import make_df, values

CLEAN = range(200)
TOXIC = range(200, 220)
FOOTER_ONLY = 300
NEAR_COPY = 301
LEAKING = 302
FOOTER = "All rights are kept by us"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    generator = TextGenerator(15)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = generator.text(30)
    rows = [(n, generator.text(120) + f"\n{FOOTER}" * (n % 10 == 0)) for n in CLEAN]
    # Use placeholder words instead of real toxic terms.
    rows += [
        (n, f"{generator.text(50)} quux vexj {generator.text(50)} quux") for n in TOXIC
    ]
    rows += [(FOOTER_ONLY, FOOTER), (NEAR_COPY, generator.edited(rows[1][1], 1))]
    rows += [(LEAKING, f"{generator.text(20_000)} {benchmark_text}")]
    rows += [(400, None), (401, ""), (401, ""), (None, "x")]
    labels = [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)]
    tables = {
        "documents": with_clashing_columns(documents(spark, rows)).withColumns(
            {"n_chars": F.length("text"), "n_dropped": F.lit(-1)}
        ),
        "labels": make_df(spark, "doc_id bigint, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, benchmark_text)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = Corpus(spark, folder).documents
    expected_removals = [set(TOXIC), {FOOTER_ONLY}, {NEAR_COPY}, {LEAKING}]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, expected_removals):
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        expected = [
            row for row in values(input_docs, "doc_id") if row[0] not in removed_ids
        ]
        assert values(docs, "doc_id") == expected
    assert values(docs.filter(F.col("text").contains(FOOTER)), "doc_id") == [(0,)]
    assert docs.filter("NOT n_chars <=> length(text) OR n_dropped <> -1").isEmpty()


def test_pipeline_packs_exactly_the_retained_documents(spark, folder):
    first_segments = corpus_pipeline.run(spark, folder).filter("start = 0")
    assert [doc_id for (doc_id,) in values(first_segments, "doc_id")] == [
        None,
        *CLEAN,
        400,
        401,
        401,
    ]


def test_each_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).isEmpty()
