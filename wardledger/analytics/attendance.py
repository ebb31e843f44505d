"""Appointment attendance, no-show follow-up and double-booking metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    trunc,
    when,
)

from wardledger.functions.ordering import ascending_nulls_last
from wardledger.operators.aggregates import deduplicate, top_row_per_group
from wardledger.operators.joins import as_of_join, lookup
from wardledger.operators.sizing import broadcast_if_small
from wardledger.operators.skew import SkewProfile
from wardledger.plans import dimensions
from wardledger.plans.encounters import filter_by_status
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.warehouse import Source, open_warehouse

STATUS_COLUMNS = {
    "attended": dimensions.ATTENDED,
    "left_unseen": dimensions.LEFT_UNSEEN,
    "no_shows": dimensions.NO_SHOW,
    "scheduled": dimensions.SCHEDULED,
    "other_status": dimensions.OTHER_STATUS,
}


def appointment_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointment counts by status group and the no-show rate per department and month.

    The rate's denominator includes only appointments with a known outcome.
    """
    warehouse = open_warehouse(spark, source)
    visits_df = warehouse["visits"].filter(warehouse.rules.is_contact())
    statuses_df = dimensions.appointment_statuses(spark, warehouse)
    return (
        with_calendar_date(visits_df, warehouse["dates"], "date_key", "visit_date")
        .join(broadcast_if_small(statuses_df), "profile_key")
        .groupBy("department_key", trunc("visit_date", "month").alias("visit_month"))
        .agg(
            count("*").alias("appointment_count"),
            *(
                count_if(col("status_group") == status_group).alias(name)
                for name, status_group in STATUS_COLUMNS.items()
            ),
        )
        .selectExpr(
            "*",
            "try_divide(no_shows, attended + left_unseen + no_shows) AS no_show_rate",
        )
    )


def no_show_follow_up(spark: SparkSession, source: Source) -> DataFrame:
    """Join each missed appointment to the patient's first attended visit on a later day, if any."""
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    patient_key = "patient_durable_key"
    provider_key = "provider_durable_key"
    join_keys = [patient_key, "day"]
    valid_visits_df = warehouse["visits"].filter(f"row_count = 1 AND {patient_key} > 0")
    visits_df = with_calendar_date(
        valid_visits_df, warehouse["dates"], "date_key", "day"
    )

    is_missed = rules.is_any(
        "status", *rules.no_show_statuses, *rules.left_unseen_statuses
    )
    missed_df = filter_by_status(visits_df, warehouse, is_missed)
    attended_df = filter_by_status(
        visits_df, warehouse, rules.is_attended()
    ).selectExpr(
        *join_keys,
        "time_key",
        "visit_key AS next_visit_key",
        "day AS next_day",
        f"{provider_key} AS next_provider",
    )
    order_within_day = [*ascending_nulls_last("time_key"), col("next_visit_key")]
    first_daily_visits_df = top_row_per_group(attended_df, join_keys, order_within_day)
    next_visits_df = as_of_join(
        missed_df.select(join_keys).distinct(),
        first_daily_visits_df,
        *join_keys,
        ["next_visit_key", "next_day", "next_provider"],
        look_ahead=True,
    )
    follow_up_df = lookup(
        deduplicate(missed_df, "visit_key", *join_keys, provider_key),
        next_visits_df,
        join_keys,
        skew=SkewProfile(missed_df, join_keys),
    )
    is_same_provider = (
        (col(provider_key) > 0) & (col(provider_key) == col("next_provider"))
    ).eqNullSafe(True)
    return follow_up_df.select(
        "visit_key",
        patient_key,
        col("day").alias("missed_date"),
        "next_visit_key",
        datediff("next_day", "day").alias("days_until_seen"),
        when(isnotnull("next_visit_key"), is_same_provider).alias("same_provider"),
    )


def double_booked_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the time slots in which a provider was booked for more than one patient.

    Canceled visits are excluded. ``attended_patients`` counts the booked patients who attended.
    """
    warehouse = open_warehouse(spark, source)
    slot_keys = ["provider_durable_key", "date_key", "time_key"]
    patient_key = "patient_durable_key"
    has_valid_keys = " AND ".join(f"{key} > 0" for key in [*slot_keys, patient_key])
    statuses_df = dimensions.appointment_statuses(spark, warehouse)
    return (
        warehouse["visits"]
        .filter(warehouse.rules.is_contact() & expr(has_valid_keys))
        .join(broadcast_if_small(statuses_df), "profile_key")
        .groupBy(*slot_keys, patient_key)
        .agg(F.max("attended").alias("attended"))
        .groupBy(slot_keys)
        .agg(
            count("*").alias("booked_patients"),
            count("attended").alias("attended_patients"),
        )
        .filter("booked_patients > 1")
    )
