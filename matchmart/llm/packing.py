"""Pack documents into training sequences by concatenating tokens and splitting at a fixed length.

The first pass tokenises each partition and materializes every document with its local offset. A
prefix sum over the partition totals makes those offsets global, and the second pass splits at
sequence boundaries. Tokens are never shuffled, and only the final sequence can be short.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm import arrays, tokenizing
from matchmart.sources.scratch import materialize

_ID_BYTES = tokenizing.ID_TYPE.itemsize
_PLACED_SCHEMA = "doc_id long, part int, before long, doc_tokens long, ids binary"


def pack(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    length: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each and pack them into sequences of ``length``.

    Returns one row per document segment with ``doc_id``, ``start`` in the document, ``length``,
    ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Documents are packed in partition and row order. The first pass is materialized, so losing an
    executor cannot change that order. See ``Encoder`` for ``by_word``.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Duplicate rows and rows with a null ``doc_id`` are packed normally. Other columns are ignored,
    and empty input returns an empty result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    encoder = tokenizing.broadcast_encoder(
        docs.sparkSession, vocabulary_path, by_word=by_word
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for chunk in arrays.iter_chunks(batches, tokenizing.CHUNK_BYTES):
            token_ids = encoder.value.encode(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "part": np.full(
                        len(chunk), TaskContext.get().partitionId(), np.int32
                    ),
                    "before": token_offset + token_ids.bounds[:-1],
                    "doc_tokens": token_ids.sizes,
                    "ids": arrays.as_binary(token_ids),
                }
            )
            token_offset += len(token_ids.values)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    tokenized = materialize(texts.mapInArrow(tokenize_partition, _PLACED_SCHEMA))
    return _split_at_sequence_boundaries(
        tokenized.join(F.broadcast(_partition_offsets(tokenized)), "part"), length
    )


def assemble_sequences(
    segments: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``boundaries`` and ``ids``.

    A short sequence is padded to ``length`` unless its token count is a power of two.
    """
    segment = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment)).alias("pieces"),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, length - F.col("n_tokens")
    ).otherwise(0)
    padding_hex = F.repeat(
        F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length.cast("int")
    )
    tokens_hex = F.array_join(F.transform("pieces.ids", lambda ids: F.hex(ids)), "")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
        F.unhex(F.concat(tokens_hex, padding_hex)).alias("ids"),
    )


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return each partition's global token offset. The window sees only one row per partition."""
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    running_total = F.sum("total").over(Window.orderBy("part"))
    return totals.select("part", (running_total - F.col("total")).alias("part_offset"))


def _split_at_sequence_boundaries(tokenized: DataFrame, length: int) -> DataFrame:
    exploded = tokenized.withColumn(
        "first", F.col("part_offset") + F.col("before")
    ).selectExpr(
        "*",
        f"""explode(sequence(
            first div {length}, (first + length(ids) div {_ID_BYTES} - 1) div {length}
        )) AS sequence_id""",
    )
    sequence_start = F.col("sequence_id") * length - F.col("first")
    start = F.greatest(sequence_start, F.lit(0))
    stop = F.least(sequence_start + length, "doc_tokens")
    first_byte = start * _ID_BYTES + 1
    byte_count = (stop - start) * _ID_BYTES
    return exploded.select(
        "doc_id",
        start.alias("start"),
        (stop - start).alias("length"),
        F.substring("ids", first_byte.cast("int"), byte_count.cast("int")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
    )
