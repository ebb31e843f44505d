"""Report scorecards for department heads and medical leadership."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    grouping,
    isnotnull,
    when,
)

from wardledger.functions.flags import CATEGORY_NEITHER_SYSTEM, first_match
from wardledger.functions.measures import (
    money_sum_or_zero,
    or_zero,
    safe_divide,
    sum_where,
)
from wardledger.plans.layout import APPOINTMENTS, COUNTER_COLUMNS
from wardledger.plans.report import PROVIDER_ROLES, Report
from wardledger.plans.scope import DEFAULT_SCOPE, ReportScope, open_coverage
from wardledger.sources.warehouse import Source

AMOUNT_COLUMNS = ("pb_amount", "hb_amount", "total_amount")


def department_scorecard(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Roll up volumes, open encounters, charge capture and amounts by location and department.

    Includes location subtotals and a grand total. The report is pre-aggregated by patient to
    reduce the input to the rollup and its exact distinct count.
    """
    is_uncharged = (col("record_type") == APPOINTMENTS) & (
        col("charge_category") == CATEGORY_NEITHER_SYSTEM
    )
    count_aggs = [
        _sum_or_zero(name).alias(name)
        for name in (*COUNTER_COLUMNS, "uncharged_encounters")
    ]
    amount_aggs = [money_sum_or_zero(name).alias(name) for name in AMOUNT_COLUMNS]
    grain = first_match(
        [
            (grouping("location") == 1, "total"),
            (grouping("department") == 1, "location"),
        ],
        "department",
    )
    scorecard_df = (
        _report(spark, source, scope)
        .withColumn("uncharged_encounters", when(is_uncharged, 1))
        .groupBy("location", "department", "patient_mrn")
        .agg(*count_aggs, *amount_aggs)
        .rollup("location", "department")
        .agg(
            *count_aggs,
            count_distinct("patient_mrn").alias("patient_count"),
            *amount_aggs,
            grain.alias("grain"),
        )
    )
    open_rate = safe_divide("open_encounters", "closeable_encounters")
    return scorecard_df.select(
        "grain", *scorecard_df.columns[:-1], open_rate.alias("open_rate")
    )


def provider_any_role_totals(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Total each provider's encounters and amounts by role and overall, without double counting."""
    provider_cols = [f"{role}_provider" for role in PROVIDER_ROLES]
    has_role = {
        role: col(f"{role}_provider") == col("provider") for role in PROVIDER_ROLES
    }
    return (
        _report(spark, source, scope)
        .withColumn("provider", explode(array_distinct(array(provider_cols))))
        .filter(isnotnull("provider"))
        .groupBy("provider")
        .agg(
            _sum_or_zero("encounter_count", has_role["appt"]).alias("encounter_count"),
            _sum_or_zero("open_encounters", has_role["appt"]).alias("open_encounters"),
            *(
                money_sum_or_zero("total_amount", has_role[role]).alias(
                    f"{role}_amount"
                )
                for role in has_role
            ),
            count("*").alias("any_role_rows"),
            money_sum_or_zero("total_amount").alias("any_role_amount"),
        )
    )


def app_involvement(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the share of encounters and amounts with an advanced-practice provider in any role.

    The output has one row per location and specialty. Reversals can push the amount share outside
    the range [0, 1].
    """
    has_app = col("app_service_yn") == "Y"
    return (
        _report(spark, source, scope)
        .groupBy("location", "appt_provider_specialty")
        .agg(
            _sum_or_zero("encounter_count").alias("encounter_count"),
            _sum_or_zero("encounter_count", has_app).alias("app_encounters"),
            money_sum_or_zero("total_amount").alias("total_amount"),
            money_sum_or_zero("total_amount", has_app).alias("app_amount"),
        )
        .withColumns(
            {
                "app_encounter_share": safe_divide("app_encounters", "encounter_count"),
                "app_amount_share": safe_divide("app_amount", "total_amount"),
            }
        )
    )


def _report(spark: SparkSession, source: Source, scope: ReportScope) -> DataFrame:
    return Report.of(open_coverage(spark, source, scope), itemised=False).rows()


def _sum_or_zero(column: str, where: Column | None = None) -> Column:
    return or_zero(F.sum(column) if where is None else sum_where(column, where))
