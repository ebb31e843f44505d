"""Extracts that aggregate, rank or union rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from wardledger.functions.flags import charge_category
from wardledger.functions.measures import (
    MONEY_TYPE,
    add_money,
    money_sum,
    nonzero_count,
    ordered_string_agg,
)
from wardledger.functions.ordering import descending_nulls_last, ascending_nulls_last
from wardledger.operators.aggregates import sum_by, top_row_per_group
from wardledger.operators.limits import limit_distinct
from wardledger.operators.skew import SkewProfile
from wardledger.operators.unions import union_by_name, union_with_tag
from wardledger.operators.windows import with_window_measures, rank, with_group_totals
from wardledger.plans.charges import (
    primary_account_order,
    charge_count,
    charge_detail,
    select_charge_detail,
    sum_by_system,
)
from wardledger.plans.scope import DEFAULT_SCOPE, ReportScope, open_coverage
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse


def procedure_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the net charge amount and quantity per billing system and procedure."""
    return (
        open_warehouse(spark, source)
        .charges()
        .groupBy("billing_system", "procedure_code")
        .agg(money_sum().alias("amount"), F.sum("quantity").alias("quantity"))
    )


def priced_charge_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count all charge rows and those with a non-zero amount, per service provider."""
    return (
        open_warehouse(spark, source)
        .charges()
        .groupBy("service_provider_durable_key")
        .agg(count("*").alias("charge_rows"), nonzero_count().alias("priced_rows"))
    )


def patient_system_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each patient's charge totals by billing system; a system with no charges is null."""
    return _by_system(open_warehouse(spark, source), "patient_durable_key")


def patient_charge_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Classify patients with charges by billing system: hospital, professional, both or neither."""
    category = charge_category(col("pb_count"), col("hb_count"))
    totals = patient_system_totals(spark, source)
    return totals.select("patient_durable_key", category.alias("charge_category"))


def billing_provider_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each billing provider's professional and hospital amounts and a non-null total."""
    key = "billing_provider_durable_key"
    amounts = _by_system(open_warehouse(spark, source), key).select(
        key, "pb_amount", "hb_amount"
    )
    return amounts.withColumn("total_amount", add_money("pb_amount", "hb_amount"))


def account_window_totals(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate the in-scope charge detail by billing system and account."""
    warehouse = open_warehouse(spark, source)
    group_keys = ["billing_system", "account_key"]
    skew = SkewProfile(
        select_charge_detail(open_coverage(spark, warehouse, scope)), group_keys
    )
    aggregates = [
        money_sum().alias("amount"),
        F.sum("charge_count").alias("charge_count"),
    ]
    return sum_by(charge_detail(spark, warehouse, scope), group_keys, aggregates, skew)


def encounter_code_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List each encounter's procedure codes by descending net amount.

    Procedures with a zero or null net quantity, such as fully reversed ones, are excluded.
    """
    codes = ordered_string_agg(
        col("procedure_code"), descending_nulls_last("amount"), col("quantity") != 0
    )
    return (
        open_warehouse(spark, source)
        .charges()
        .groupBy("encounter_key", "procedure_code")
        .agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"))
        .groupBy("encounter_key")
        .agg(codes.alias("codes"))
    )


def department_provider_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all service providers within each service department by descending net charges."""
    department_key = "service_department_key"
    provider_key = "service_provider_durable_key"
    charges = open_warehouse(spark, source).charges()
    return with_window_measures(
        charges.groupBy(department_key, provider_key).agg(money_sum().alias("amount")),
        department_key,
        [*descending_nulls_last("amount"), *ascending_nulls_last(provider_key)],
        {"provider_rank": rank()},
        SkewProfile(charges, department_key),
    )


def postings_with_encounter_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ledger row with its encounter's balance, excluding placeholder encounters."""
    ledger = open_warehouse(spark, source)["billing_transactions"].filter(
        "encounter_key > 0"
    )
    postings = ledger.select("transaction_key", "encounter_key", "amount")
    with_balance = with_group_totals(
        postings, "encounter_key", {"balance": F.sum("amount")}
    )
    return with_balance.withColumn("balance", col("balance").cast(MONEY_TYPE))


def largest_charges(spark: SparkSession, source: Source, top: int = 100) -> DataFrame:
    """Return the ``top`` largest charges, breaking ties by lowest key for deterministic results."""
    charges = open_warehouse(spark, source).charges().filter("amount IS NOT NULL")
    candidates = charges.select(
        "transaction_key", "encounter_key", "procedure_code", "amount"
    )
    return limit_distinct(candidates, [desc("amount"), asc("transaction_key")], top)


def patient_main_account(spark: SparkSession, source: Source) -> DataFrame:
    """Return the account with the highest net charges for each patient."""
    totals = (
        open_warehouse(spark, source)
        .charges()
        .groupBy("patient_durable_key", "account_key")
        .agg(money_sum().alias("account_amount"))
    )
    return top_row_per_group(totals, "patient_durable_key", primary_account_order())


def visit_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every version of each visit: the union of the visits table and all its updates."""
    warehouse = open_warehouse(spark, source)
    return union_by_name([warehouse["visit_updates"], warehouse["visits"]])


def department_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Union encounter counts and ledger totals by department and type, tagged by record type."""
    warehouse = open_warehouse(spark, source)
    encounters = warehouse["encounters"].groupBy("department_key", "encounter_type")
    ledger = warehouse["billing_transactions"].groupBy(
        "department_key", "transaction_type"
    )
    return union_with_tag(
        "record_type",
        {
            "Encounters": encounters.agg(F.sum("row_count").alias("encounter_count")),
            "Ledger": ledger.agg(money_sum().alias("amount")),
        },
    )


def _by_system(warehouse: Warehouse, key: str) -> DataFrame:
    return sum_by_system(
        warehouse.charges().select("*", charge_count()), warehouse.rules, [key]
    )
