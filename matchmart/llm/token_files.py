"""Read and write flat token files: raw token ids with a separator after each document.

These files have no index, so documents are counted by scanning for the separator. Files are split
into blocks that tasks scan independently. A prefix scan over one summary row per block then gives
each block the number of preceding documents and the start offset of its first document.

Tasks open the files with PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.llm import arrays, tokenizing
from matchmart.operators.lookups import lookup
from matchmart.session import shuffle_partitions
from matchmart.sources.files import HadoopFileSystem
from matchmart.sources.scratch import materialize

_BLOCK_SUMMARY_SCHEMA = (
    "file string, first long, file_tokens long, found long, last long, ends array<long>"
)


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count tokens per document in the files at ``path``, reading ids as NumPy dtype ``id_type``.

    Returns one row per document: ``file``, ``ordinal`` and ``start`` within the file, ``n_tokens``
    excluding the separator, and a ``terminated`` flag. Results do not depend on ``block_tokens``.

    Consecutive separators delimit an empty document. A document may span any number of blocks but
    never crosses files: ids after a file's last separator form an unterminated document.
    Empty files and directories produce no rows. A file truncated mid-id raises an error.
    """
    width = _validate_id_type(id_type, separator).itemsize

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            filesystem, file_path = _resolve_filesystem(block["file"])
            with filesystem.open_input_file(file_path) as file:
                content = file.read_at(block_tokens * width, block["first"] * width)
            if len(content) % width:
                raise ValueError(f"{block['file']} ends within an id")
            ends = block["first"] + np.flatnonzero(
                np.frombuffer(content, id_type) == separator
            )
            summary = {
                "found": [len(ends)],
                "last": [ends[-1] if len(ends) else -1],
                "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
            }
            yield pa.record_batch(
                {name: [value] for name, value in block.items()} | summary
            )

    blocks = _plan_blocks(spark, path, width, block_tokens)
    return _merge_block_summaries(
        materialize(blocks.mapInArrow(scan_blocks, _BLOCK_SUMMARY_SCHEMA)), block_tokens
    )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary_path: str,
    separator: int,
    id_type: str = "<u2",
    by_word: bool = False,
) -> DataFrame:
    """Write one token file per partition to a new directory and return each document's location.

    Returns ``doc_id``, ``file`` and ``ordinal`` for every row. Null text becomes an empty document.
    The separator must be an id that no text can produce, such as a special token id. Each file is
    written atomically, and task retries are idempotent.
    """
    _validate_id_type(id_type, separator)
    hadoop_fs = HadoopFileSystem(docs.sparkSession, output_dir)
    if hadoop_fs.names(output_dir):
        raise FileExistsError(output_dir)
    hadoop_fs.make_folder(output_dir)
    output_dir = hadoop_fs.qualified(output_dir)
    encoder = tokenizing.broadcast_encoder(
        docs.sparkSession, vocabulary_path, by_word=by_word, plain_specials=True
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(output_dir)
        file_name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
        temp_name = f".{uuid4().hex}"
        docs_written = 0
        with filesystem.open_output_stream(f"{base_path}/{temp_name}") as file:
            for chunk in arrays.iter_chunks(batches, tokenizing.CHUNK_BYTES):
                ids = encoder.value.encode(chunk["text"], separator).values
                if np.count_nonzero(ids == separator) > len(chunk):
                    raise ValueError(f"a text holds the separator {separator}")
                file.write(ids.astype(_validate_id_type(id_type, ids.max())))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "file": pa.repeat(f"{output_dir}/{file_name}", len(chunk)),
                        "ordinal": docs_written + np.arange(len(chunk)),
                    }
                )
                docs_written += len(chunk)
        filesystem.move(f"{base_path}/{temp_name}", f"{base_path}/{file_name}")

    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), "text"
    ).sortWithinPartitions("doc_id", "text")
    return materialize(
        sorted_docs.mapInArrow(
            write_partition, "doc_id long, file string, ordinal long"
        )
    )


def _validate_id_type(id_type: str, max_id: int) -> np.dtype:
    if not 0 <= max_id <= np.iinfo(id_type).max:
        raise ValueError(f"id {max_id} does not fit {id_type}")
    return np.dtype(id_type)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for an unescaped, Spark-style URI."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _plan_blocks(
    spark: SparkSession, path: str, width: int, block_tokens: int
) -> DataFrame:
    """Compute block start offsets from the file listing alone and spread them across partitions."""
    listing = spark.read.format("binaryFile").load(path).filter("length > 0")
    file_sizes = listing.selectExpr(
        "path AS file", f"(length + {width - 1}) div {width} AS file_tokens"
    )
    block_start_expr = (
        f"explode(sequence(0L, file_tokens - 1, {block_tokens})) AS first"
    )
    blocks = file_sizes.selectExpr("file", block_start_expr, "file_tokens")
    return blocks.repartition(shuffle_partitions(spark), "file", "first")


def _merge_block_summaries(summaries: DataFrame, block_tokens: int) -> DataFrame:
    """Run a prefix scan over the small per-block summaries, then explode blocks into documents."""
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = summaries.select(
        "file",
        "first",
        F.coalesce(F.sum("found").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias("end_before"),
    )
    has_unterminated_doc = (
        f"first + {block_tokens} >= file_tokens AND last < file_tokens - 1"
    )
    blocks = lookup(summaries, block_offsets, ["file", "first"]).withColumn(
        "ends",
        F.expr(f"IF({has_unterminated_doc}, array_append(ends, file_tokens), ends)"),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    boundaries = F.arrays_zip(
        previous_ends.alias("previous"), F.col("ends").alias("end")
    )
    documents = blocks.select(
        "file", "file_tokens", "documents_before", F.posexplode(boundaries)
    )
    return documents.selectExpr(
        "file",
        "documents_before + pos AS ordinal",
        "col.previous + 1 AS start",
        "col.end - col.previous - 1 AS n_tokens",
        "col.end < file_tokens AS terminated",
    )
