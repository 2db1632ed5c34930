"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns, regardless of their names. Empty input produces empty
output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import queries
from matchmart.llm.corpus import Corpus
from matchmart.llm.decontamination import drop_leaks
from matchmart.llm.line_templates import drop_recurring_lines
from matchmart.llm.near_duplicates import drop_near_duplicates
from matchmart.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Filter out documents flagged by the corpus's toxicity model.

    Scores depend only on the text, so duplicate rows get the same result. Null and empty texts get
    the lowest score.
    """
    model = queries.toxicity_model(Corpus(spark, corpus_dir))
    return docs.filter(model.judge("text")["score"] < queries.TOXICITY_THRESHOLD)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove recurring lines and drop documents that become blank as a result.

    ``n_chars``, if present, is recomputed for modified texts. Documents that were already null or
    blank are kept, and duplicate rows count as separate documents.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    cleaned_df = drop_recurring_lines(nested_df).filter(
        r"n_dropped = 0 OR text RLIKE '\\S'"
    )
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_dropped") > 0, length).otherwise(
            columns["n_chars"]
        )
    return cleaned_df.select(*(expr.alias(name) for name, expr in columns.items()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's lowest ``doc_id``.

    Rows with no words or a null ``doc_id`` are kept. Rows that share a ``doc_id`` are kept or
    dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and very short texts are kept."""
    return drop_leaks(docs, Corpus(spark, corpus_dir).benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the chunks with their IDs.

    Null text is treated as empty.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet in shared storage."""
    docs = Corpus(spark, corpus_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    return docs
