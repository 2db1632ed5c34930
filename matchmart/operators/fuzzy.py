"""An exact edit-distance join that uses signature blocking to avoid a cross join.

Each candidate is split into segments. Two edits affect at most two segments, so a text within two
edits contains all the others unchanged: those before the edits as its prefix, those after as its
suffix, and those in between shifted by at most two positions. Both sides generate these signatures,
an equi-join finds the pairs that share one, and Levenshtein distance is computed only for those.
There are no false negatives. The more candidates share a length, the more segments they are split
into, which keeps false positives rare.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.lookups import lookup, only_in
from matchmart.session import shuffle_partitions
from matchmart.sources.scratch import materialize

MAX_EDITS = 2
MIN_SEGMENTS = 3

# All (text length minus candidate length, shift of the middle) pairs possible within two edits.
_DISPLACEMENTS = [
    (length_diff, shift)
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
]


def find_fuzzy_matches(
    texts: DataFrame, candidates: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return all (``text``, ``candidate``) pairs in the same scope at most two edits apart.

    Both inputs must be deduplicated. An edit inserts, deletes or replaces one code point. The
    result has the scope columns, both strings and their distance in ``edits``.
    """
    displacements = ", ".join(
        f"struct({length_diff}, {shift})" for length_diff, shift in _DISPLACEMENTS
    )
    probes = texts.selectExpr(
        "*", f"inline(array({displacements})) AS (_growth, _shift)"
    )
    probes = probes.withColumn("_length", F.expr("length(text) - _growth"))
    entries = candidates.selectExpr("*", "0 AS _shift", "length(candidate) AS _length")
    block_keys = [*scope, "_length"]
    segment_counts = entries.groupBy(*block_keys).agg(
        F.expr(f"greatest({MIN_SEGMENTS}, int(log2(count(*))) - 2) AS _segments")
    )
    segment_counts = materialize(
        only_in(segment_counts, probes.select(*block_keys).distinct(), block_keys)
    )
    probes = lookup(probes, segment_counts, block_keys)
    entries = lookup(entries, segment_counts, block_keys)
    pairs = _build_signatures(probes, scope, "text").join(
        _build_signatures(entries, scope, "candidate"), [*scope, "_signature"]
    )
    distinct_pairs = pairs.select(*scope, "text", "candidate").distinct()
    edit_distance = F.levenshtein("text", "candidate", MAX_EDITS)
    return distinct_pairs.withColumn("edits", edit_distance).filter("edits >= 0")


def _build_signatures(df: DataFrame, scope: Sequence[str], text_col: str) -> DataFrame:
    """Build one signature per pair of omitted segments ``_i < _j`` in a string of ``_length``."""

    def start_expr(segment: str) -> str:
        return f"int(bigint({segment}) * _length div _segments)"

    prefix = f"left({text_col}, {start_expr('_i')})"
    middle = f"substr({text_col}, {start_expr('_i + 1')} + _shift + 1, {start_expr('_j')} - {start_expr('_i + 1')})"
    suffix = f"right({text_col}, _length - {start_expr('_j + 1')})"
    # Repartition first: a small input explodes into many rows, so Spark would use too few tasks.
    return (
        df.repartition(shuffle_partitions(df.sparkSession), *scope, text_col)
        .selectExpr("*", "explode(sequence(0, _segments - 2)) AS _i")
        .selectExpr("*", "explode(sequence(_i + 1, _segments - 1)) AS _j")
        .selectExpr(
            *scope,
            text_col,
            f"xxhash64(_length, _i, _j, {prefix}, {middle}, {suffix}) AS _signature",
        )
    )
