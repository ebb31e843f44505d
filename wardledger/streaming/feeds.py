"""Streaming file sources backed by folders of incoming Parquet files."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators.sizing import file_count
from wardledger.sources.folders import is_write_complete, overwrite_writer
from wardledger.sources.schemas import TABLES
from wardledger.sources.warehouse import Warehouse, conform_to_schema

REPLAY_BATCHES = 3
REPLAY_ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class Feed:
    """A landing folder where new rows for a warehouse table arrive as Parquet files."""

    table: str
    folder: str
    files_per_batch: int = 1_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the feed as a streaming DataFrame with the table's declared schema.

        Existing files are checked for missing columns, which would otherwise be read as nulls.
        """
        schema = TABLES[self.table]
        if file_count(spark.read.schema(schema).parquet(self.folder)):
            conform_to_schema(spark.read.parquet(self.folder), schema, self.table)
        reader = spark.readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )


def create_replay_feed(
    warehouse: Warehouse, table_name: str, folder: str, batches: int = REPLAY_BATCHES
) -> Feed:
    """Create a backfill feed that replays a static table in about ``batches`` micro-batches.

    A table that has enough files and matches the declared schema is read in place. Otherwise it
    is first copied to ``folder``, once, preserving row order.
    """
    spark, df = warehouse.spark, warehouse[table_name]
    num_files = file_count(df)
    source_path = warehouse.paths.get(table_name)
    if (
        source_path
        and num_files >= batches
        and spark.read.parquet(source_path).sameSemantics(df)
    ):
        return Feed(table_name, source_path, ceil(num_files / batches))
    if not is_write_complete(spark, folder):
        rows_per_file = min(ceil(df.count() / batches), REPLAY_ROWS_PER_FILE)
        overwrite_writer(df).option("maxRecordsPerFile", rows_per_file).parquet(folder)
    num_files = file_count(spark.read.schema(df.schema).parquet(folder))
    return Feed(table_name, folder, max(ceil(num_files / batches), 1))
