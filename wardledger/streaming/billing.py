"""Streaming jobs that incrementally maintain the ledger and charge summary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from wardledger.jobs.stored_summary import StoredChargeSummary
from wardledger.operators.aggregates import deduplicate
from wardledger.operators.joins import lookup
from wardledger.operators.skew import NO_SKEW
from wardledger.plans.scope import DEFAULT_SCOPE, Coverage, ReportScope
from wardledger.sources.batch_tables import AppendTable
from wardledger.sources.schemas import BILLING_TRANSACTIONS, DATE, schema_of
from wardledger.sources.warehouse import Source
from wardledger.streaming.job import StreamJob

LANDED_SCHEMA = StructType([*BILLING_TRANSACTIONS, *schema_of(posting_date=DATE)])


class LedgerIngest(StreamJob):
    """Ingests each transaction exactly once, no matter how late a duplicate arrives.

    The target table serves as the deduplication state. Each batch reads only the table's key
    column, and only the files and pages that overlap the batch's key ranges.
    """

    def __init__(self, spark: SparkSession, source: Source, folder: str | None = None):
        super().__init__(spark, source, folder)
        self.table = AppendTable(
            spark, f"{self.folder}/table", LANDED_SCHEMA, "transaction_key"
        )

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        key_col = "transaction_key"
        existing_keys_df = self.table.matching(batch_df.select(key_col)).select(key_col)
        new_df = lookup(
            deduplicate(batch_df, key_col),
            existing_keys_df,
            key_col,
            "left_anti",
            NO_SKEW,
        )
        self.table.append(
            batch_id, new_df.withColumn("posting_date", to_date("posted_at"))
        )


class LiveChargeSummary(StreamJob):
    """Updates the charge summary groups affected by each micro-batch of the billing feed."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str | None = None,
        scope: ReportScope = DEFAULT_SCOPE,
    ):
        super().__init__(spark, source, folder)
        self.folder = scope.subfolder(self.folder)
        self._summary = StoredChargeSummary(
            Coverage(self.warehouse, scope), self.folder
        )
        self.table = self._summary.table

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        self._summary.apply(batch_id, batch_df)


def stream_ledger_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the ledger into a table with exactly one row per transaction."""
    return LedgerIngest(spark, source, output).replay_history()


def stream_charge_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Stream the ledger into a charge summary table that matches the batch-computed summary."""
    return LiveChargeSummary(spark, source, output, scope).replay_history()
