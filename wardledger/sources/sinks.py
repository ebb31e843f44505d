"""Output writers for downstream consumers: clustered Parquet and lossless CSV."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from wardledger.operators.sizing import largest_input_bytes
from wardledger.sources.folders import overwrite_writer

MIN_BYTES_PER_RANGE = 2**19

# Multiline CSV files are not splittable on read, so keep each file small.
CSV_ROWS_PER_FILE = 250_000

# RFC 4180 quoting, preserving whitespace and embedded line breaks.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def store_partitioned(df: DataFrame, folder: str, *split_by: str) -> DataFrame:
    """Overwrite a Parquet table partitioned by ``split_by`` and read it back."""
    overwrite_writer(df).partitionBy(*split_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def store_clustered(
    df: DataFrame, folder: str, keys: Sequence[str], split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table, range-partitioned and sorted by ``keys``, and read it back.

    Parquet statistics then let key lookups skip unrelated files. The input partition ID is the
    last range-partitioning column, so a hot key can be spread across several tasks and files.
    """
    sort_cols = [*split_by, *keys]
    tagged_df = df.withColumn("_origin", spark_partition_id())
    # An explicit partition count prevents AQE from coalescing ranges that compress well.
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        largest_input_bytes(df) // MIN_BYTES_PER_RANGE + 1, max_partitions
    )
    clustered_df = tagged_df.repartitionByRange(num_partitions, *sort_cols, "_origin")
    return store_partitioned(
        clustered_df.drop("_origin").sortWithinPartitions(*sort_cols), folder, *split_by
    )


def write_text(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files. Nulls become empty fields and empty strings ``""``."""
    overwrite_writer(df).options(
        **CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE
    ).csv(folder)


def read_text(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_text``, failing on malformed rows or a header mismatch."""
    # The reader fills empty fields with nullValue, then converts every matching field to null.
    # A sentinel that cannot occur in the data keeps nulls distinct from empty strings.
    return (
        spark.read.schema(schema)
        .options(
            **CSV_OPTIONS,
            nullValue=uuid.uuid4().hex,
            unescapedQuoteHandling="RAISE_ERROR",
        )
        .csv(folder, multiLine=True, mode="FAILFAST", enforceSchema=False)
    )
