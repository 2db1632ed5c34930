"""Reader for a corpus directory containing one ``<table>.parquet`` file or dataset per table."""

from pyspark.sql import DataFrame, SparkSession


class Corpus:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @property
    def documents(self) -> DataFrame:
        """Documents, with ``doc_id``, ``text`` and any additional columns."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Toxicity labels for a subset of documents, with ``doc_id`` and ``toxic`` (0 or 1)."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (``item_id``, ``text``) that must not appear in the training data."""
        return self._read("benchmark")

    @property
    def conversations(self) -> DataFrame:
        """Chat messages, with ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
