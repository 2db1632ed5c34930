"""Rule-based quality filtering that compiles a table of thresholds into a single projection.

It needs no shuffle or UDF and takes O(n log n) time for a text of n words.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.expressions import labels_where, let, positions

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦·]\s"
_ELLIPSIS_SUFFIXES = ("...", "…")

# Very common function words of English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für ist mit nicht sich und von zu
    avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se una y
""".split()


class QualityRule(NamedTuple):
    """A document passes if ``count``, divided by ``per`` if given, is within the bounds."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


# Most thresholds come from the Gopher quality filters (Rae et al., 2021).
DEFAULT_RULES = (
    QualityRule("length", "n_words", at_least=50, at_most=100_000),
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.04),
    QualityRule("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``failed`` rule names and ``kept`` flag.

    - ``n_words``: words split on ASCII whitespace; ``word_chars``: code points in those words
    - ``n_stop_words``: case-insensitive matches; ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_repeat_words``: words covered by trigrams that occur more than once in the text
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end with an ellipsis

    Bounds are inclusive, and a ratio with a zero denominator passes. Null text is treated as
    empty, and long texts are not truncated. Duplicate rows and rows with a null ``doc_id`` are
    evaluated normally. Other columns are ignored, and empty input returns an empty result.
    """
    stats = _compute_text_stats(F.coalesce("text", F.lit("")), stop_words)
    # A generator stops the optimiser from inlining the statistics into every rule and later filter.
    stats_df = docs.select("doc_id", F.inline(F.array(stats)))
    failed_rules = labels_where(*((_violates_rule(rule), rule.name) for rule in rules))
    return stats_df.withColumns(
        {"failed": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def _violates_rule(rule: QualityRule) -> Column:
    value = F.try_divide(rule.count, rule.per) if rule.per else F.col(rule.count)
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def _compute_text_stats(text: Column, stop_words: Sequence[str]) -> Column:
    def ends_in_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return F.exists(
            F.lit(list(_ELLIPSIS_SUFFIXES)), lambda suffix: trimmed.endswith(suffix)
        )

    def build_stats(words: Column, lines: Column) -> Column:
        lower_stop_words = [word.lower() for word in stop_words]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(lower_stop_words))
            ),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_in_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(words, lambda words: let(lines, lambda lines: build_stats(words, lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low
    bits. Sorting these finds the few candidates, which are then verified by sorting on their text.
    """

    def trigram_at(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def decode_trigram(entry: Column) -> Column:
        position = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(position)).alias("words"), position.alias("at")
        )

    hashed = F.transform(
        positions(F.size(words) - 2),
        lambda position: F.shiftleft(
            F.hash(*trigram_at(position)).cast("long"), 32
        ).bitwiseOR(position),
    )
    candidates = F.transform(
        _entries_with_duplicate_keys(hashed, lambda entry: F.shiftright(entry, 32)),
        decode_trigram,
    )
    duplicates = _entries_with_duplicate_keys(candidates, lambda entry: entry["words"])
    covered_positions = F.transform(
        duplicates, lambda entry: F.sequence(entry["at"], entry["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key is not unique. Sorting must make equal keys adjacent."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return let(F.sort_array(entries), find_duplicates)
