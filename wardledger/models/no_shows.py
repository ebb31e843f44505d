"""Predict the no-show probability of booked visits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayname, expr, log1p, when

from wardledger.functions.measures import or_zero
from wardledger.models.learning import (
    DEFAULT_CUTOFF,
    MAX_ITERATIONS,
    with_predicted_probability,
)
from wardledger.operators.aggregates import deduplicate
from wardledger.operators.joins import lookup
from wardledger.plans.encounters import filter_by_status
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, open_warehouse

BOOKING_FEATURES = (
    "visit_type",
    "encounter_type",
    "financial_class",
    "department",
    "weekday",
    "hour",
)
HISTORY_FEATURES = ("times_missed", "times_attended")


def no_show_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a no-show classifier on visits before ``cutoff`` and score visits on or after it.

    Features are the attributes known at booking time and the patient's counts of attended and
    missed visits before the cutoff. Each training visit's own outcome is excluded from the counts
    to avoid target leakage. ``no_show`` is the actual outcome, included for evaluation; scores
    never depend on it.
    """
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    is_no_show = rules.is_any("status", *rules.no_show_statuses)
    valid_visits = warehouse["visits"].filter("row_count = 1")
    visits = with_calendar_date(valid_visits, warehouse["dates"], "date_key", "day")
    examples = stage(
        deduplicate(
            filter_by_status(visits, warehouse, is_no_show | rules.is_attended()),
            "visit_key",
            "patient_durable_key",
            is_no_show.cast("int").alias("no_show"),
            (col("day") < cutoff).alias("is_past"),
            "visit_type",
            "encounter_type",
            "financial_class",
            col("department_key").cast("string").alias("department"),
            dayname("day").alias("weekday"),
            expr("CAST(time_key DIV 100 AS STRING) AS hour"),
        ),
        "no-show-examples",
    )
    attendance_history = (
        examples.filter("is_past AND patient_durable_key > 0")
        .groupBy("patient_durable_key")
        .agg(
            F.sum("no_show").alias("missed"),
            F.sum(1 - col("no_show")).alias("attended"),
        )
    )
    examples = lookup(
        examples, attendance_history, "patient_durable_key", "left"
    ).withColumns(
        {
            "times_missed": _leave_one_out_log_count("missed", own=col("no_show")),
            "times_attended": _leave_one_out_log_count(
                "attended", own=1 - col("no_show")
            ),
        }
    )
    scored = with_predicted_probability(
        examples.filter("is_past"),
        examples.filter("NOT is_past"),
        "no_show",
        [*BOOKING_FEATURES, *HISTORY_FEATURES],
        max_iterations,
    )
    return scored.select("visit_key", "no_show", "score")


def _leave_one_out_log_count(count_col: str, own: Column) -> Column:
    """Return ``log1p`` of a patient's count, excluding a training visit's ``own`` contribution."""
    return log1p(or_zero(col(count_col) - when(col("is_past"), own).otherwise(0)))
