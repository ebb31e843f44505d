"""Patient-level analytics: provider attribution, activity timelines and episodes of care."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, get, lag, lit, negative, when

from wardledger.functions.measures import money_sum_or_zero
from wardledger.functions.ordering import descending_nulls_last
from wardledger.operators.aggregates import top_row_per_group
from wardledger.operators.joins import lookup
from wardledger.operators.skew import NO_SKEW, SkewProfile
from wardledger.operators.unions import union_by_name
from wardledger.operators.windows import (
    with_window_measures,
    lag_value,
    rank,
    with_group_totals,
)
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

PATIENT_KEY = "patient_durable_key"
PROVIDER = "provider_durable_key"

# Record types in a patient's timeline, in sort order within a day.
RECORD_TYPES = ("Encounter", "Visit", "Transaction")


def patient_main_provider(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each patient to their most frequent provider and add that provider's panel size.

    Ties are broken by the most recent encounter date, then by the lowest provider key.
    """
    encounters_df = patient_encounters(open_warehouse(spark, source)).filter(
        col(PROVIDER) > 0
    )
    patient_provider_df = encounters_df.groupBy(PATIENT_KEY, PROVIDER).agg(
        count("*").alias("provider_encounters"), F.max("date_key").alias("last_seen")
    )
    attributed_df = top_row_per_group(
        patient_provider_df,
        PATIENT_KEY,
        [
            negative("provider_encounters"),
            *descending_nulls_last("last_seen"),
            col(PROVIDER),
        ],
        F.sum("provider_encounters").alias("patient_encounters"),
        count("*").alias("provider_count"),
    ).drop("last_seen")
    skew = SkewProfile(encounters_df, PROVIDER)
    return with_group_totals(attributed_df, PROVIDER, {"panel_size": count("*")}, skew)


def patient_activity_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Union each patient's encounters, visits and transactions into one numbered timeline."""
    warehouse = open_warehouse(spark, source)
    encounters_df = warehouse["encounters"].selectExpr(
        "0 AS kind",
        "encounter_key AS record_key",
        PATIENT_KEY,
        "date_key",
        "encounter_type AS detail",
    )
    visits_df = warehouse["visits"].selectExpr(
        "1 AS kind",
        "visit_key AS record_key",
        PATIENT_KEY,
        "date_key",
        "visit_type AS detail",
    )
    transactions_df = warehouse["billing_transactions"].selectExpr(
        "2 AS kind",
        "transaction_key AS record_key",
        PATIENT_KEY,
        "service_date_key AS date_key",
        "transaction_type AS detail",
        "amount",
    )
    records_df = union_by_name([encounters_df, visits_df, transactions_df]).filter(
        col(PATIENT_KEY) > 0
    )
    timeline_df = with_window_measures(
        with_calendar_date(records_df, warehouse["dates"], "date_key", "activity_date"),
        PATIENT_KEY,
        [col("activity_date"), col("kind"), col("record_key")],
        {"sequence_number": rank(), "previous_date": lag_value(col("activity_date"))},
        SkewProfile(records_df, PATIENT_KEY),
        once_per=["kind", "record_key"],
    )
    return timeline_df.select(
        get(lit(list(RECORD_TYPES)), "kind").alias("record_type"),
        "record_key",
        PATIENT_KEY,
        "activity_date",
        "detail",
        "amount",
        "sequence_number",
        datediff("activity_date", "previous_date").alias("days_since_previous"),
    )


def care_episodes(
    spark: SparkSession, source: Source, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each patient's encounters into episodes of care and total their charges.

    A gap longer than ``max_gap_days`` starts a new episode. Encounters are pre-aggregated by
    patient and day, so each window partition is bounded by the number of calendar days.
    """
    warehouse = open_warehouse(spark, source)
    encounter_totals_df = (
        warehouse.charges()
        .groupBy("encounter_key")
        .agg(F.sum("amount").alias("amount"))
    )
    encounters_df = with_calendar_date(
        patient_encounters(warehouse), warehouse["dates"], "date_key", "day"
    )
    daily_totals_df = (
        lookup(encounters_df, encounter_totals_df, "encounter_key", "left", NO_SKEW)
        .groupBy(PATIENT_KEY, "day")
        .agg(count("*").alias("encounters"), F.sum("amount").alias("amount"))
    )
    patient_window = Window.partitionBy(PATIENT_KEY).orderBy("day")
    is_same_episode = datediff("day", lag("day").over(patient_window)) <= max_gap_days
    return (
        daily_totals_df.withColumn("starts", when(is_same_episode, 0).otherwise(1))
        .withColumn("episode_number", F.sum("starts").over(patient_window).cast("int"))
        .groupBy(PATIENT_KEY, "episode_number")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("encounters").alias("encounter_count"),
            money_sum_or_zero().alias("amount"),
        )
    )


def patient_encounters(warehouse: Warehouse) -> DataFrame:
    """Return encounters with ``row_count = 1`` and valid encounter and patient keys."""
    return warehouse["encounters"].filter(
        f"row_count = 1 AND encounter_key > 0 AND {PATIENT_KEY} > 0"
    )
