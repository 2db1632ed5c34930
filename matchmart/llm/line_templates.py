"""Remove boilerplate lines whose template recurs across documents: menus, footers, counters, logs.

Lines are assigned to the leaves of a fixed-depth tree, first by token count and then by leading
tokens, as in the Drain log parser (He et al., 2017). Drain then merges a leaf's lines sequentially,
which is order-dependent and needs the whole leaf in one task. Here a token is constant if enough
documents contain it at that position in that leaf, and a variable field otherwise. Counting yields
the same templates however the corpus is partitioned, and no leaf is ever collected into one task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm import arrays
from matchmart.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    hash_combine,
    concat_ranges,
)
from matchmart.llm.blocks import Blocks, Tally, doc_id_sort_keys

# Leading tokens match by construction, so templates with inferred fields need extra constants.
_CONSTANTS_BEYOND_LEADING = 2


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 10,
    leading_tokens: int = 2,
    min_similarity: float = 0.5,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_docs`` documents.

    Lines are split on ``\\n`` and tokens on ASCII whitespace. A token containing a digit is always
    a variable field. A line is generalized only if its fraction of constant tokens is at least
    ``min_similarity``; otherwise it is its own template. With ``keep_first``, the lowest ``doc_id``
    containing a template keeps those lines, so heavily duplicated text is not removed entirely.

    Returns every row and column, with the updated ``text`` plus ``n_lines`` and ``n_dropped``,
    which overwrite existing columns of those names. A null text stays null and has no lines, blank
    lines are kept, and there is no line length limit. Each row, including duplicates, counts as one
    document no matter how often it contains a line. A null ``doc_id`` sorts last. An empty input
    produces an empty result.
    """
    core_columns = {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text")}
    column_names = [
        name for name in docs.columns if name.lower() not in ("n_lines", "n_dropped")
    ]
    aliases = {
        name: name if name in core_columns else f"column_{i}"
        for i, name in enumerate(column_names)
    }
    rows = docs.select(
        *(
            core_columns.get(name, docs[_quote_identifier(name)]).alias(alias)
            for name, alias in aliases.items()
        )
    )
    blocks = Blocks.of_texts(rows)

    def count_leaves(block: pa.Table) -> Tally:
        lines = _Lines(block, leading_tokens)
        return lines.tally(lines.leaves, np.arange(len(lines.leaves)))

    def count_tokens(block: pa.Table, frequent_leaves: pa.Table) -> Tally:
        lines = _Lines(block, leading_tokens)
        line_idx = np.flatnonzero(Tally.unpack(frequent_leaves).find(lines.leaves) >= 0)
        tokens, has_digit = lines.placed_tokens(line_idx)
        return lines.tally(
            tokens.values[~has_digit], line_idx[tokens.owners][~has_digit]
        )

    def count_templates(block: pa.Table, tree: pa.Table) -> Tally:
        lines = _Lines(block, leading_tokens)
        return lines.tally(*lines.templates(Tally.unpack(tree), min_similarity))

    def drop_lines(block: pa.Table, key_counts: pa.Table) -> pa.Table:
        lines = _Lines(block, leading_tokens)
        recurring = Tally.unpack(key_counts)
        templates, line_idx = lines.templates(recurring, min_similarity)
        key_idx = recurring.find(templates)
        drop_idx = line_idx[key_idx >= 0]
        first_doc_ids = recurring.tags[key_idx[key_idx >= 0]]
        if keep_first:
            drop_idx = drop_idx[
                lines.doc_ids[lines.rows.owners[drop_idx]] != first_doc_ids
            ]
        return lines.without(drop_idx)

    leaves = blocks.recurring(count_leaves, min_docs)
    tree = leaves.union(blocks.recurring(count_tokens, min_docs, leaves))
    key_counts = tree.union(blocks.recurring(count_templates, min_docs, tree))
    result = blocks.visit(
        drop_lines, f"{rows.schema.toDDL()}, n_lines long, n_dropped long", key_counts
    )
    return result.toDF(*column_names, "n_lines", "n_dropped")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class _Lines:
    """The tokenized lines of a block, indexed from 0, with the leaf hash of each line."""

    def __init__(self, block: pa.Table, leading_tokens: int):
        self.block = block
        self.leading_tokens = leading_tokens
        self.doc_ids = doc_id_sort_keys(block)
        doc_lines = pc.split_pattern(block["text"].combine_chunks(), "\n")
        self.texts = doc_lines.flatten()
        line_counts = pc.list_value_length(doc_lines).fill_null(0).to_numpy()
        self.rows = RaggedArray(
            np.arange(len(self.texts)), sizes_to_offsets(line_counts)
        )
        self.words = arrays.whitespace_token_spans(self.texts)
        self.sizes = np.diff(self.words.bounds)
        digit_idx = np.flatnonzero(arrays.between(self.words.data, "0", "9"))
        self.numeric = np.zeros(len(self.words.starts), bool)
        self.numeric[np.searchsorted(self.words.stops, digit_idx, side="right")] = True
        prefix, has_digit = self._tokens(
            self.rows.values, np.minimum(self.sizes, leading_tokens)
        )
        self.leaves = hash_combine(
            RaggedArray(prefix.values * ~has_digit, prefix.bounds).sums(), self.sizes
        )

    def placed_tokens(self, line_idx: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Return (leaf, position, token) hashes for the given lines, and a has-digit token mask."""
        tokens, has_digit = self._tokens(line_idx, self.sizes[line_idx])
        hashes = hash_combine(
            tokens.values, np.repeat(self.leaves[line_idx], tokens.sizes)
        )
        return RaggedArray(hashes, tokens.bounds), has_digit

    def templates(
        self, tree: Tally, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the template hashes and indices of the non-blank lines in frequent leaves."""
        line_idx = np.flatnonzero((tree.find(self.leaves) >= 0) & (self.sizes > 0))
        tokens, has_digit = self.placed_tokens(line_idx)
        is_constant = tree.find(tokens.values) >= 0
        n_constants = RaggedArray(is_constant, tokens.bounds).sums()
        n_inferred_fields = RaggedArray(~is_constant & ~has_digit, tokens.bounds).sums()
        can_generalize = (n_constants >= min_similarity * tokens.sizes) & (
            (n_inferred_fields == 0)
            | (n_constants >= self.leading_tokens + _CONSTANTS_BEYOND_LEADING)
        )
        template_tokens = RaggedArray(
            tokens.values * (is_constant | ~can_generalize[tokens.owners]),
            tokens.bounds,
        )
        return hash_combine(template_tokens.sums(), self.leaves[line_idx]), line_idx

    def tally(self, keys: np.ndarray, line_idx: np.ndarray) -> Tally:
        """Count keys once per document. ``line_idx`` gives each key's line and must be sorted."""
        unique_keys = arrays.sort_and_deduplicate(
            RaggedArray(keys, np.searchsorted(line_idx, self.rows.bounds))
        )
        return Tally(
            unique_keys.values,
            np.ones(len(unique_keys.values), np.int64),
            self.doc_ids[unique_keys.owners],
        )

    def without(self, drop_idx: np.ndarray) -> pa.Table:
        keep_mask = np.ones(len(self.texts), bool)
        keep_mask[drop_idx] = False
        n_retained = RaggedArray(keep_mask, self.rows.bounds).sums()
        retained_lines = pa.ListArray.from_arrays(
            sizes_to_offsets(n_retained), self.texts.filter(keep_mask)
        )
        texts = pc.if_else(
            n_retained < self.rows.sizes,
            pc.binary_join(retained_lines, "\n"),
            self.block["text"],
        )
        table = self.block.drop_columns("block")
        table = table.set_column(
            table.schema.get_field_index("text"), table.field("text"), texts
        )
        table = table.append_column("n_lines", pa.array(self.rows.sizes))
        return table.append_column("n_dropped", pa.array(self.rows.sizes - n_retained))

    def _tokens(
        self, line_idx: np.ndarray, counts: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Hash (position, token) for the first ``counts`` tokens of the given lines."""
        token_idx = concat_ranges(self.words.bounds[line_idx], counts)
        data, starts, stops, _ = self.words
        spans = arrays.Spans(
            data, starts[token_idx], stops[token_idx], sizes_to_offsets(counts)
        )
        hashes = hash_combine(spans.hashes().values, concat_ranges(0, counts))
        return RaggedArray(hashes, spans.bounds), self.numeric[token_idx]
