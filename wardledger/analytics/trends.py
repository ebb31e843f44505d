"""Charge time series: daily trends and posting lag."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    last_day,
    lead,
    sequence,
    to_date,
    trunc,
    when,
)

from wardledger.functions.measures import money_sum_or_zero, nonzero_count
from wardledger.operators.quantiles import histogram_quantiles
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.warehouse import Source, open_warehouse

LAG_QUANTILES = {"median_lag": Fraction(1, 2), "p90_lag": Fraction(9, 10)}


def daily_charge_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled daily charges per service department, with 7-day and month-to-date totals.

    The windows run over daily aggregates, so partition size is bounded by the number of days.
    """
    warehouse = open_warehouse(spark, source)
    department_key = "service_department_key"
    charges = warehouse.charges().filter(isnotnull(department_key))
    daily_totals = (
        with_calendar_date(
            charges, warehouse["dates"], "service_date_key", "charged_date"
        )
        .groupBy(department_key, "charged_date")
        .agg(nonzero_count().alias("charge_count"), money_sum_or_zero().alias("amount"))
    )
    # Fill date gaps by exploding each row up to the day before the next date with charges.
    next_date = lead("charged_date").over(
        Window.partitionBy(department_key).orderBy("charged_date")
    )
    is_charged = col("service_date") == col("charged_date")
    gap_filled = (
        daily_totals.withColumn(
            "last_date", coalesce(date_sub(next_date, 1), "charged_date")
        )
        .withColumn("service_date", explode(sequence("charged_date", "last_date")))
        .select(
            department_key,
            "service_date",
            when(is_charged, col("charge_count")).otherwise(0).alias("charge_count"),
            when(is_charged, col("amount")).otherwise(0).alias("amount"),
        )
    )
    department_window = Window.partitionBy(department_key).orderBy("service_date")
    month_window = Window.partitionBy(
        department_key, trunc("service_date", "month")
    ).orderBy("service_date")
    return gap_filled.withColumns(
        {
            "week_amount": F.sum("amount").over(department_window.rowsBetween(-6, 0)),
            "month_to_date": F.sum("amount").over(month_window),
            "amount_week_before": lag("amount", 7).over(department_window),
        }
    )


def charge_posting_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the lag in days from service to posting, per department and service month.

    Quantiles are exact. ``late_amount`` is the amount posted after the service month ended, which
    a month-end report would have missed.
    """
    warehouse = open_warehouse(spark, source)
    charges = warehouse.charges().filter(isnotnull("posted_at"))
    posted_date = to_date("posted_at")
    histogram = (
        with_calendar_date(
            charges, warehouse["dates"], "service_date_key", "service_date"
        )
        .groupBy(
            "department_key",
            trunc("service_date", "month").alias("service_month"),
            datediff(posted_date, "service_date").alias("lag"),
        )
        .agg(
            count("*").alias("charges"),
            money_sum_or_zero().alias("amount"),
            money_sum_or_zero(where=posted_date > last_day("service_date")).alias(
                "late_amount"
            ),
        )
    )
    group_keys = ["department_key", "service_month"]
    return histogram_quantiles(
        histogram,
        group_keys,
        "lag",
        "charges",
        LAG_QUANTILES,
        F.sum("charges").alias("charge_rows"),
        expr("sum(lag * charges) / sum(charges) AS mean_lag"),
        money_sum_or_zero().alias("amount"),
        money_sum_or_zero("late_amount").alias("late_amount"),
    ).select(
        *group_keys, "charge_rows", "mean_lag", *LAG_QUANTILES, "amount", "late_amount"
    )
