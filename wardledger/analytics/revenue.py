"""Revenue breakdowns by department, payer, specialty, procedure and encounter."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, negative, when

from wardledger.functions.measures import (
    MONEY_TYPE,
    add_money,
    money_sum,
    money_sum_or_zero,
    or_zero,
    safe_divide,
)
from wardledger.functions.ordering import descending_nulls_last
from wardledger.operators.aggregates import top_n_per_group, top_row_per_group
from wardledger.operators.joins import as_of_join, lookup
from wardledger.operators.skew import NO_SKEW
from wardledger.operators.windows import group_sum, with_window_measures, rank
from wardledger.plans.dimensions import get_latest_current_providers
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.warehouse import Source, open_warehouse


def cross_department_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate charges by encounter department and the department that performed the service."""
    warehouse = open_warehouse(spark, source)
    encounter_totals_df = (
        warehouse.charges()
        .filter("encounter_key > 0")
        .groupBy("encounter_key", "service_department_key")
        .agg(
            *(
                money_sum(where=in_system).alias(f"{prefix}_amount")
                for prefix, in_system in warehouse.rules.systems().items()
            )
        )
    )
    encounter_departments_df = warehouse["encounters"].selectExpr(
        "encounter_key", "department_key AS encounter_department_key"
    )
    department_total = F.sum("total_amount").over(
        Window.partitionBy("encounter_department_key")
    )
    return (
        lookup(
            encounter_totals_df, encounter_departments_df, "encounter_key", skew=NO_SKEW
        )
        .groupBy("encounter_department_key", "service_department_key")
        .agg(
            count("*").alias("encounter_count"),
            money_sum("pb_amount").alias("pb_amount"),
            money_sum("hb_amount").alias("hb_amount"),
        )
        .withColumn("total_amount", add_money("pb_amount", "hb_amount"))
        .withColumn("home_total", department_total)
        .withColumn("amount_share", safe_divide("total_amount", "home_total"))
        .drop("home_total")
    )


def financial_class_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate charges, collections and write-offs by financial class and billing system.

    Each encounter takes the financial class of its last visit, which avoids join fan-out.
    """
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    visits_df = warehouse["visits"].filter("encounter_key > 0")
    payers_df = top_row_per_group(
        visits_df.select("encounter_key", "visit_key", "financial_class"),
        "encounter_key",
        descending_nulls_last("visit_key"),
    )
    is_collection = rules.is_any("transaction_type", rules.payment, rules.refund)
    is_write_off = rules.is_any("transaction_type", rules.adjustment)
    encounter_totals_df = (
        warehouse["billing_transactions"]
        .groupBy("encounter_key", "billing_system")
        .agg(
            count("*").alias("ledger_rows"),
            money_sum(where=rules.is_charge()).alias("charged"),
            (-money_sum(where=is_collection)).alias("collected"),
            (-money_sum(where=is_write_off)).alias("written_off"),
        )
    )
    return (
        lookup(encounter_totals_df, payers_df, "encounter_key", "left", NO_SKEW)
        .groupBy("financial_class", "billing_system")
        .agg(
            F.sum("ledger_rows").alias("ledger_rows"),
            *(
                money_sum_or_zero(name).alias(name)
                for name in ("charged", "collected", "written_off")
            ),
        )
        .withColumn("collection_rate", safe_divide("collected", "charged"))
    )


def charges_by_provider_version(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate charges by the service provider's service-date specialty and current specialty.

    The report joins to current provider versions, so rows where the two specialties differ show
    the amounts it attributes to a specialty other than the one that earned them.
    """
    warehouse = open_warehouse(spark, source)
    daily_totals_df = (
        with_calendar_date(
            warehouse.charges(), warehouse["dates"], "service_date_key", "day", "left"
        )
        .groupBy(col("service_provider_durable_key").alias("durable_key"), "day")
        .agg(count("*").alias("charge_rows"), F.sum("amount").alias("amount"))
    )
    versions_df = warehouse["providers"].selectExpr(
        "durable_key",
        "valid_from AS day",
        "provider_key",
        "specialty AS specialty_then",
    )
    deduplicated_versions_df = top_row_per_group(
        versions_df, ["durable_key", "day"], descending_nulls_last("provider_key")
    )
    point_in_time_df = as_of_join(
        daily_totals_df,
        deduplicated_versions_df,
        "durable_key",
        "day",
        ["specialty_then"],
    )
    current_providers_df = get_latest_current_providers(warehouse, "specialty").toDF(
        "durable_key", "specialty_now"
    )
    return (
        lookup(point_in_time_df, current_providers_df, "durable_key", "left", NO_SKEW)
        .groupBy("specialty_then", "specialty_now")
        .agg(
            F.sum("charge_rows").alias("charge_rows"),
            money_sum_or_zero().alias("amount"),
        )
    )


def top_procedures_per_department(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the top procedures by net amount for each service department and billing system."""
    warehouse = open_warehouse(spark, source)
    group_keys = ["service_department_key", "billing_system"]
    patient_key = col("patient_durable_key")
    procedure_totals_df = (
        warehouse.charges()
        .filter(warehouse.rules.is_reported_system())
        .dropna(subset=["procedure_code", "amount"])
        .groupBy(*group_keys, "procedure_code")
        .agg(
            money_sum().alias("amount"),
            or_zero(F.sum("quantity")).alias("quantity"),
            count_distinct(when(patient_key > 0, patient_key)).alias("patient_count"),
        )
    )
    order_by = [desc("amount"), col("procedure_code")]
    return top_n_per_group(
        procedure_totals_df, group_keys, order_by, top, "code_rank"
    ).select(
        *group_keys,
        "code_rank",
        "procedure_code",
        "amount",
        "quantity",
        "patient_count",
    )


def charge_share_of_encounter(spark: SparkSession, source: Source) -> DataFrame:
    """Return each charge with its encounter total, its share of that total and its rank by amount.

    Tied amounts share a rank and leave a gap after it, as with SQL ``RANK``.
    """
    charges_df = open_warehouse(spark, source).charges()
    charges_df = charges_df.filter("encounter_key > 0 AND amount IS NOT NULL")
    ranked_df = with_window_measures(
        charges_df.select("transaction_key", "encounter_key", "amount"),
        "encounter_key",
        [negative("amount")],
        {
            "encounter_charges": group_sum(lit(1)),
            "encounter_amount": group_sum(col("amount")),
            "amount_rank": rank(),
        },
        once_per="transaction_key",
    )
    return ranked_df.select(
        "transaction_key",
        "encounter_key",
        "amount",
        "encounter_charges",
        col("encounter_amount").cast(MONEY_TYPE),
        safe_divide("amount", "encounter_amount").alias("amount_share"),
        "amount_rank",
    )
