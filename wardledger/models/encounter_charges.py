"""Predict an encounter's charges before they are posted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger.functions.measures import money_sum, or_zero
from wardledger.models.learning import (
    DEFAULT_CUTOFF,
    MAX_ITERATIONS,
    with_predicted_probability,
    with_smoothed_median,
)
from wardledger.operators.aggregates import deduplicate_transactions
from wardledger.operators.joins import with_key_exists_flag, lookup
from wardledger.operators.skew import NO_SKEW
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

# Features that segment encounters, ordered from coarsest to finest.
SEGMENT_COLUMNS = ("encounter_type", "patient_class", "visit_type", "department")


def hospital_charge_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability of a hospital charge for each encounter on or after ``cutoff``.

    A high ``score`` where ``has_hb`` is 0 indicates a potentially missing charge.
    """
    warehouse = open_warehouse(spark, source)
    hospital_charges = warehouse.charges().filter(
        warehouse.rules.is_hospital() & (col("amount") != 0)
    )
    labeled = with_key_exists_flag(
        _build_examples(warehouse, cutoff),
        "encounter_key",
        hospital_charges.select("encounter_key"),
        "has_hb",
        NO_SKEW,
    )
    examples = stage(
        labeled.withColumn("has_hb", col("has_hb").cast("int")), "hb-examples"
    )
    training = examples.filter("is_past")
    scoring = examples.filter("NOT is_past")
    scored = with_predicted_probability(
        training, scoring, "has_hb", list(SEGMENT_COLUMNS), max_iterations
    )
    return scored.select("encounter_key", "has_hb", "score")


def encounter_amount_model(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict total professional and hospital charges for each encounter on or after ``cutoff``.

    The prediction is the smoothed median total of pre-cutoff encounters in the same segment.
    """
    warehouse = open_warehouse(spark, source)
    charges = warehouse.charges().filter(warehouse.rules.is_reported_system())
    totals = (
        deduplicate_transactions(charges, "encounter_key", "amount")
        .groupBy("encounter_key")
        .agg(money_sum().alias("total_amount"))
    )
    labeled = lookup(
        _build_examples(warehouse, cutoff), totals, "encounter_key", "left", NO_SKEW
    )
    examples = stage(
        labeled.withColumn("total_amount", or_zero("total_amount")), "amount-examples"
    )
    return with_smoothed_median(
        examples.filter("is_past"),
        examples.filter("NOT is_past"),
        "total_amount",
        SEGMENT_COLUMNS,
        "predicted_amount",
    ).select("encounter_key", "total_amount", "predicted_amount")


def _build_examples(warehouse: Warehouse, cutoff: date) -> DataFrame:
    valid_encounters = warehouse["encounters"].filter(
        "encounter_key > 0 AND row_count = 1"
    )
    return (
        with_calendar_date(valid_encounters, warehouse["dates"], "date_key", "day")
        .withColumn("department", col("department_key").cast("string"))
        .select(
            "encounter_key", *SEGMENT_COLUMNS, (col("day") < cutoff).alias("is_past")
        )
    )
