"""Semi joins, anti joins and deduplication that avoid shuffling document text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.checks import find_duplicate_keys
from matchmart.operators.lookups import not_in, only_in
from matchmart.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000


def semi_join(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return documents matching a row of ``keys_df`` on all its columns, which must be numeric."""
    return only_in(
        docs, _broadcast_if_small(keys_df), keys_df.columns, match_nulls=True
    )


def anti_join(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return documents with no matching row in ``keys_df``."""
    return not_in(docs, _broadcast_if_small(keys_df), keys_df.columns, match_nulls=True)


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows. Only rows with a duplicate hash are compared in full."""
    hashed = rows.select(F.struct("*").alias("row")).withColumn(
        "hash", F.xxhash64("row")
    )
    duplicate_hashes = materialize(find_duplicate_keys(hashed, ["hash"]).select("hash"))
    deduplicated = semi_join(hashed, duplicate_hashes).distinct()
    return anti_join(hashed, duplicate_hashes).union(deduplicated).select("row.*")


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. Counting evaluates it, so materialize it first."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
