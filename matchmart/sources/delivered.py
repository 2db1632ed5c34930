"""Source tables, stored in a folder with one ``<table>.parquet`` file or dataset per table."""

import re

from pyspark.sql import DataFrame, SparkSession

from matchmart import tables
from matchmart.schema import Table


class SourceReader:
    """Reads source tables with their declared schemas to avoid schema inference."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(re.sub(r"\.parquet$", ".{parquet}", self.path(table)))

    @property
    def seasons(self) -> DataFrame:
        return self.read(tables.SEASONS)

    @property
    def competitions(self) -> DataFrame:
        return self.read(tables.COMPETITIONS)

    @property
    def standings(self) -> DataFrame:
        return self.read(tables.STANDINGS)

    @property
    def match_results(self) -> DataFrame:
        return self.read(tables.MATCH_RESULTS)

    @property
    def player_stats(self) -> DataFrame:
        return self.read(tables.PLAYER_STATS)

    @property
    def sources(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The star schema's three source tables: standings, match results and player stats."""
        return self.standings, self.match_results, self.player_stats

    @property
    def standing_snapshots(self) -> DataFrame:
        return self.read(tables.STANDING_SNAPSHOTS)

    @property
    def team_versions(self) -> DataFrame:
        return self.read(tables.TEAM_VERSIONS)

    @property
    def csv_lines(self) -> DataFrame:
        return self.read(tables.CSV_LINES)

    @property
    def load_log(self) -> DataFrame:
        return self.read(tables.LOAD_LOG)
