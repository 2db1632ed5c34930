import re
from collections import defaultdict

import pytest

from matchmart.llm import queries
from matchmart.llm.corpus import Corpus
from matchmart.llm.line_templates import drop_recurring_lines
from tests.llm.support import WORD, TextGenerator, documents, with_clashing_columns
from tests.support import sort_rows, values


def brute_force(rows, min_docs):
    def tokenize(line):
        tokens = WORD.findall(line)
        masked = [None if re.search("[0-9]", token) else token for token in tokens]
        return tokens, masked, (len(tokens), *masked[:2])

    def extract_template(line):
        tokens, masked, leaf_key = tokenize(line)
        template = [
            t if len(docs_by_token[leaf_key, n, t]) >= min_docs else None
            for n, t in enumerate(masked)
        ]
        num_constants = len(template) - template.count(None)
        use_template = 2 * num_constants >= len(tokens) and (
            template == masked or num_constants >= 4
        )
        return tuple(template if use_template else tokens)

    lines = [
        (n, line)
        for n, (_, text) in enumerate(rows)
        for line in (text or "").split("\n")
    ]
    docs_by_token = defaultdict(set)
    docs_by_template = defaultdict(set)
    for n, line in lines:
        _, masked, leaf_key = tokenize(line)
        for position, token in enumerate(masked):
            docs_by_token[leaf_key, position, token].add(n)
    for n, line in lines:
        docs_by_template[extract_template(line)].add(n)

    def should_keep(doc_id, line):
        matching_docs = docs_by_template[extract_template(line)]
        min_doc_id = min(rows[n][0] for n in matching_docs)
        return (
            not WORD.search(line)
            or len(matching_docs) < min_docs
            or doc_id == min_doc_id
        )

    for doc_id, text in rows:
        yield doc_id, text and "\n".join(
            line for line in text.split("\n") if should_keep(doc_id, line)
        )


def test_drops_templated_lines_and_preserves_prose(spark):
    generator = TextGenerator(7)
    bodies = [
        f"It was {generator.text(6)}\n\nIt is {generator.text(1)}\n{n} {n + 1}"
        for n in range(12)
    ]
    rows = [
        (n, f"Home\nPosted by {generator.text(1)} in the forum\n{body}\nPage {n} of 12")
        for n, body in enumerate(bodies)
    ]
    result = drop_recurring_lines(documents(spark, rows), keep_first=False)
    assert values(result) == [(n, body, 7, 3) for n, body in enumerate(bodies)]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [(1, "a\nb\nb"), (2, "b"), (2, "b"), (None, "b\nc\nc\nc")]
    rows += [(3, None), (4, ""), (5, " \n")]
    docs = with_clashing_columns(documents(spark, rows))
    result = drop_recurring_lines(docs.selectExpr("'old' AS n_lines", "*"), min_docs=3)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert values(result, "doc_id", "text", "n_lines", "n_dropped", "block") == [
        (None, "c\nc\nc", 4, 1, "block"),
        (1, "a\nb\nb", 3, 0, "block"),
        *[(2, "", 1, 1, "block")] * 2,
        (3, None, 0, 0, "block"),
        (4, "", 1, 0, "block"),
        (5, " \n", 2, 0, "block"),
    ]
    assert drop_recurring_lines(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("partitions", [1, 13])
def test_matches_brute_force_regardless_of_partition_count(
    spark, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    common = TextGenerator(8, vocabulary=3)
    rare = TextGenerator(9)
    long_line = rare.text(20_000)

    def make_token_pair():
        tokens = [common.text(1)] * 5 + [rare.text(1), str(rare.random.randrange(50))]
        return [common.text(1), rare.random.choice(tokens)]

    def make_text():
        lines = (
            [t for _ in range(rare.random.randint(0, 3)) for t in make_token_pair()]
            for _ in range(8)
        )
        return "\n".join(map(" ".join, lines))

    rows = [(n, make_text() + f"\n{long_line} {n}" * (n % 40 == 0)) for n in range(200)]
    result = drop_recurring_lines(documents(spark, rows), min_docs=4)
    assert values(result, "doc_id", "text") == list(brute_force(rows, 4))


def test_query_matches_brute_force(spark, medium_folder):
    rows = Corpus(spark, medium_folder).documents.select("doc_id", "text").collect()
    result = values(queries.deduplicated_lines(spark, medium_folder), "doc_id", "text")
    assert result == sort_rows(brute_force(rows, 10)) != sort_rows(rows)
