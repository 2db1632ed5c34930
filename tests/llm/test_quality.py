from collections import Counter

import duckdb

from matchmart.llm import queries
from matchmart.llm.quality import QualityRule, assess_quality
from tests.llm.support import WORD, TextGenerator, documents, with_clashing_columns
from tests.support import assert_matches_sql, values


def generate_prose(generator, num_words):
    return " ".join(f"the {word}" for word in generator.words(num_words // 2))


def repeated_words(text):
    words = WORD.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )


def test_counts_match_hand_computed_values(spark):
    text = "The a b é😀 x\n \n- #1 <b>...\r\n \nThe a b é😀 x"
    rows = [(1, text), (2, None), (None, " \n"), (3, "a a a a"), (3, "a a a a")]
    result = assess_quality(with_clashing_columns(documents(spark, rows))).drop(
        "failed", "kept"
    )
    assert values(result) == [
        (None, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, 11, 27, 2, 3, 8, 3, 1, 1, 1),
        (2, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        *[(3, 4, 4, 4, 0, 4, 1, 0, 0, 0)] * 2,
    ]


def test_repeated_word_counts_match_brute_force_despite_hash_collisions(spark):
    rows = [(n, TextGenerator(n, vocabulary=2 + n).text(10 * n)) for n in range(20)]
    rows.append((20, TextGenerator(20, vocabulary=400).text(300_000)))
    actual = values(assess_quality(documents(spark, rows)), "doc_id", "n_repeat_words")
    assert actual == [(doc_id, repeated_words(text)) for doc_id, text in rows]


def test_each_rule_rejects_text_that_violates_it(spark):
    generator = TextGenerator(5)
    # Synthetic low-quality texts, keyed by the rule they violate.
    texts = {
        "": generate_prose(generator, 50),
        "length": generate_prose(generator, 48),
        "word_length": generate_prose(generator, 60) + "x" * 900,
        "symbols": generate_prose(generator, 60) + " ### $$$ &&&",
        "stop_words": " ".join(f"word{n}" for n in range(60)),
        "repeated_words": " ".join([generate_prose(generator, 30)] * 2),
        "repeated_lines": f"menu\n{generate_prose(generator, 60)}\nmenu",
        "bullet_lines": "\n".join(
            f"• {generate_prose(generator, 10)}" for _ in range(6)
        ),
        "ellipsis_lines": "\n".join(
            f"{generate_prose(generator, 10)}… " for _ in range(6)
        ),
    }
    result = assess_quality(documents(spark, enumerate(texts.values())))
    actual = values(result, "doc_id", "array_join(failed, ',')", "kept")
    assert actual == [(n, rule, not rule) for n, rule in enumerate(texts)]


def test_custom_rule_accepts_value_at_threshold(spark):
    docs = documents(spark, [(1, "Ja b"), (2, "ja b c"), (3, None)])
    result = assess_quality(
        docs, [QualityRule("half", "n_stop_words", "n_words", at_least=0.5)], ["ja"]
    )
    assert values(result, "doc_id", "kept") == [(1, True), (2, False), (3, True)]
    assert assess_quality(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_shuffle_or_python_udfs(
    spark, sample_folder
):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
        "documents"
    )
    result = queries.quality_verdicts(spark, sample_folder)
    assert_matches_sql(result, queries.quality_verdicts, connection)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
