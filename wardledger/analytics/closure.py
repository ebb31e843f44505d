"""Encounter closure metrics: provider worklists, closure lag and daily backlog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from wardledger.analytics.trends import LAG_QUANTILES
from wardledger.functions.flags import first_match
from wardledger.functions.measures import or_zero, sum_where
from wardledger.functions.ordering import ascending_nulls_last
from wardledger.operators.aggregates import deduplicate
from wardledger.operators.quantiles import histogram_quantiles
from wardledger.operators.windows import with_window_measures, rank
from wardledger.plans.encounters import closeable_visits
from wardledger.plans.scope import DEFAULT_AS_OF
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse


def open_encounter_worklist(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each provider's attended visits that are still open, ranked oldest first."""
    warehouse = open_warehouse(spark, source)
    open_visits_df = closeable_visits(
        warehouse["visits"].filter("closed = 0"), warehouse
    )
    columns = ["visit_key", "encounter_id", "provider_durable_key", "department_key"]
    worklist_df = with_calendar_date(
        open_visits_df, warehouse["dates"], "date_key", "visit_date", "left"
    ).select(
        *columns, "visit_date", datediff(lit(as_of), "visit_date").alias("days_open")
    )
    return with_window_measures(
        worklist_df,
        "provider_durable_key",
        [*ascending_nulls_last("visit_date"), col("visit_key")],
        {"queue_position": rank()},
        once_per="visit_key",
    )


def provider_closure_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider's open visit count and exact quantiles of closure lag in days."""
    lag_days = when(col("closed") == 1, datediff("closed_date", "visit_date"))
    histogram_df = (
        _closeable_visits_with_dates(
            open_warehouse(spark, source), "provider_durable_key"
        )
        .groupBy("provider_durable_key", lag_days.alias("lag"))
        .agg(
            count("*").alias("visits"), count_if(col("closed") == 0).alias("still_open")
        )
    )
    return histogram_quantiles(
        histogram_df,
        "provider_durable_key",
        "lag",
        "visits",
        LAG_QUANTILES,
        F.sum("visits").alias("closeable_visits"),
        F.sum("still_open").alias("open_visits"),
        or_zero(sum_where("visits", isnotnull("lag"))).alias("timed_visits"),
    )


def open_backlog_daily(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the end-of-day open visit count and oldest open visit's age per department and day.

    To avoid exploding each visit into one row per day, visits are grouped into cohorts by
    department and visit date. A cohort's open count decreases as its visits are closed.
    """
    last_open_date = first_match(
        [
            (col("closed") == 0, as_of),
            (
                (col("closed") == 1) & isnotnull("closed_date"),
                least(date_sub("closed_date", 1), lit(as_of)),
            ),
        ]
    )
    cohort_window = Window.partitionBy("department_key", "visit_date").orderBy(
        desc("last_open")
    )
    intervals_df = (
        _closeable_visits_with_dates(open_warehouse(spark, source), "department_key")
        .groupBy("department_key", "visit_date", last_open_date.alias("last_open"))
        .count()
        .filter("last_open >= visit_date")
        .withColumns(
            {
                "still_open": F.sum("count").over(cohort_window),
                "first_open": coalesce(
                    lead("last_open").over(cohort_window) + 1, "visit_date"
                ),
            }
        )
    )
    return (
        intervals_df.withColumn(
            "backlog_date", explode(sequence("first_open", "last_open"))
        )
        .groupBy("department_key", "backlog_date")
        .agg(
            F.sum("still_open").alias("open_visits"),
            datediff("backlog_date", F.min("visit_date")).alias("oldest_days"),
        )
    )


def _closeable_visits_with_dates(warehouse: Warehouse, group_key: str) -> DataFrame:
    closeable_df = closeable_visits(warehouse["visits"], warehouse)
    visits_df = deduplicate(
        closeable_df, "visit_key", group_key, "date_key", "closed", "closed_date_key"
    )
    visits_df = with_calendar_date(
        visits_df, warehouse["dates"], "date_key", "visit_date", "left"
    )
    return with_calendar_date(
        visits_df, warehouse["dates"], "closed_date_key", "closed_date", "left"
    )
