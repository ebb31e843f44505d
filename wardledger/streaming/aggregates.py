"""Streaming aggregations of the billing feed. Spark manages state; updated rows are upserted."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, to_date, when, window

from wardledger.functions.flags import all_present, charge_category
from wardledger.functions.measures import add_money, money_sum, nonzero_count
from wardledger.operators.sizing import broadcast_if_small
from wardledger.sources.batch_tables import KeyedTable
from wardledger.sources.folders import empty_dataframe
from wardledger.sources.schemas import BILLING_TRANSACTIONS
from wardledger.sources.warehouse import Source
from wardledger.streaming.job import StreamJob

# State is one row per department and day, so this is enough regardless of ledger size.
DAILY_STATE_PARTITIONS = 4

ALERT_PERIOD = "7 days"
ALERT_MIN_REVERSALS = 3
ALERT_PERCENT = 5


class RunningAggregate(StreamJob):
    """An update-mode streaming aggregation that upserts its output into a keyed table."""

    output_mode = "update"
    keys: tuple[str, ...]

    @cached_property
    def table(self) -> KeyedTable:
        """The target table, holding the latest row for each key."""
        schema = self.transform(
            empty_dataframe(self.spark, BILLING_TRANSACTIONS)
        ).schema
        return KeyedTable(self.spark, f"{self.folder}/table", schema, self.keys)

    def is_withdrawn(self) -> Column | None:
        """Return the merge's delete condition, or ``None`` if rows are never deleted."""
        return None

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        self.table.merge(batch_id, batch_df, delete=self.is_withdrawn())


class DailyChargeTotals(RunningAggregate):
    """Charge totals by posting date, service area and location. Late data updates past dates."""

    keys = ("posting_date", "service_area_id", "location_id")
    max_partitions = DAILY_STATE_PARTITIONS

    def transform(self, ledger_df: DataFrame) -> DataFrame:
        departments_df = self.warehouse["departments"].select(
            "department_key", *self.keys[1:]
        )
        amount_exprs = [
            money_sum(where=in_system) for in_system in self.rules.systems().values()
        ]
        return (
            ledger_df.filter(self.rules.is_charge() & isnotnull("posted_at"))
            .join(broadcast_if_small(departments_df), "department_key", "left")
            .withColumn("posting_date", to_date("posted_at"))
            .groupBy(*self.keys)
            .agg(*amount_exprs, add_money(*amount_exprs), nonzero_count())
            .toDF(*self.keys, "pb_amount", "hb_amount", "total_amount", "charge_count")
        )


class EncounterCategories(RunningAggregate):
    """Tracks each encounter's charge category and first charge timestamp per billing system."""

    keys = ("encounter_key",)

    def transform(self, ledger_df: DataFrame) -> DataFrame:
        charge_conditions = {
            prefix: in_system & (col("amount") != 0)
            for prefix, in_system in self.rules.systems().items()
        }
        count_exprs = [
            count_if(cond).alias(f"{prefix}_count")
            for prefix, cond in charge_conditions.items()
        ]
        first_charge_exprs = [
            F.min(when(cond, col("posted_at"))).alias(f"first_{prefix}_at")
            for prefix, cond in charge_conditions.items()
        ]
        return (
            ledger_df.filter(self.rules.is_charge() & (col("encounter_key") > 0))
            .groupBy("encounter_key")
            .agg(*count_exprs, *first_charge_exprs)
            .withColumn(
                "charge_category", charge_category(col("pb_count"), col("hb_count"))
            )
        )


class ReversalAlerts(RunningAggregate):
    """Flags seven-day sliding windows in which a department has a high charge reversal rate."""

    keys = ("department_key", "period_start")
    max_partitions = DAILY_STATE_PARTITIONS

    def transform(self, ledger_df: DataFrame) -> DataFrame:
        is_reversal = col("amount") < 0
        return (
            ledger_df.filter(self.rules.is_charge() & (col("amount") != 0))
            .filter(all_present("posted_at", "department_key"))
            .groupBy("department_key", window("posted_at", ALERT_PERIOD, "1 day"))
            .agg(
                to_date("window.start").alias("period_start"),
                count("*").alias("charge_count"),
                count_if(is_reversal).alias("reversal_count"),
                money_sum(where=is_reversal).alias("reversed_amount"),
            )
            .drop("window")
        )

    def is_withdrawn(self) -> Column:
        reversal_count = col("reversal_count")
        exceeds_rate_threshold = (
            reversal_count * 100 > col("charge_count") * ALERT_PERCENT
        )
        return ~(exceeds_rate_threshold & (reversal_count >= ALERT_MIN_REVERSALS))


def stream_daily_charge_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the ledger into professional and hospital totals by posting date and location."""
    return DailyChargeTotals(spark, source, output).replay_history()


def stream_encounter_category(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the ledger to compute each encounter's charge category and first charge timestamps."""
    return EncounterCategories(spark, source, output).replay_history()


def stream_reversal_alerts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the ledger into active reversal alerts. Late data can raise or clear an alert."""
    return ReversalAlerts(spark, source, output).replay_history()
