"""Extracts that filter, reshape or recode the rows of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger.functions.flags import first_match
from wardledger.operators.joins import lookup
from wardledger.operators.unions import pad_to_schema
from wardledger.plans.encounters import non_visit_encounters
from wardledger.plans.scope import DEFAULT_SCOPE, ReportScope, open_coverage
from wardledger.sources.schemas import VISITS
from wardledger.sources.warehouse import Source, open_warehouse


def encounter_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return all encounters with simplified column names and counted and placeholder flags."""
    return open_warehouse(spark, source)["encounters"].selectExpr(
        "encounter_id AS encounter",
        "encounter_type AS kind",
        "patient_class AS setting",
        "row_count <=> 1 AS is_counted",
        "encounter_key < 1 AS is_placeholder",
    )


def visits_in_setting(
    spark: SparkSession, source: Source, patient_class: str = "Outpatient"
) -> DataFrame:
    """Return visits whose encounter has the given patient class, keeping all visit columns."""
    warehouse = open_warehouse(spark, source)
    visits = warehouse["visits"]
    matches = warehouse["encounters"].filter(
        warehouse.rules.is_any("patient_class", patient_class)
    )
    return lookup(visits, matches.select("encounter_key"), "encounter_key").select(
        visits.columns
    )


def unbooked_as_visits(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Conform encounters without a visit to the visits schema, for tools that require it."""
    return pad_to_schema(
        non_visit_encounters(spark, source, scope), VISITS, {"time_key": 0}
    )


def reversed_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return charge reversals on non-placeholder encounters."""
    charges = open_warehouse(spark, source).charges()
    return charges.filter("amount < 0 AND quantity != 0 AND encounter_key > 0")


def window_postings(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return ledger rows with a service date in the reporting window, for all types and areas."""
    coverage = open_coverage(spark, source, scope)
    return coverage.within_window(
        coverage.warehouse["billing_transactions"], "service_date_key"
    )


def advanced_practice_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return current and historical provider versions with an advanced practice type."""
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    return warehouse["providers"].filter(
        rules.is_any("provider_type", *rules.app_types)
    )


def contact_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Return counted encounters whose types are neither excluded nor null, for all dates."""
    warehouse = open_warehouse(spark, source)
    return warehouse["encounters"].filter(warehouse.rules.is_contact())


def own_provider_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return all versions of the health system's internal providers, plus placeholder rows."""
    warehouse = open_warehouse(spark, source)
    is_internal = warehouse.rules.is_any("id_type", warehouse.rules.provider_id_type)
    return warehouse["providers"].filter(is_internal | (col("provider_key") < 0))


def visits_without_closure_data(spark: SparkSession, source: Source) -> DataFrame:
    """Return visits with a null closed flag, and closed visits with no closed date."""
    visits = open_warehouse(spark, source)["visits"]
    return visits.filter("closed IS NULL OR (closed = 1 AND closed_date_key IS NULL)")


def current_patient_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patient versions flagged as current."""
    return open_warehouse(spark, source).current("patients")


def posting_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each ledger row by its effect on accounts receivable.

    Unrecognised transaction types pass through unchanged.
    """
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    effect = first_match(
        [
            (rules.is_charge() & (col("amount") < 0), "reversed"),
            (rules.is_charge(), "billed"),
            (rules.is_any("transaction_type", rules.payment, rules.refund), "cash"),
            (rules.is_any("transaction_type", rules.adjustment), "written off"),
        ],
        col("transaction_type"),
    )
    ledger = warehouse["billing_transactions"]
    return ledger.select("transaction_key", effect.alias("effect"), "amount")
