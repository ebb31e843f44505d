"""Extracts that join fact tables to dimensions or to other fact tables."""

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.measures import money_sum, nonzero_count
from wardledger.operators.joins import lookup
from wardledger.operators.sizing import broadcast_if_small
from wardledger.operators.skew import NO_SKEW, SkewProfile
from wardledger.plans.charges import SYSTEM_KEYS, charge_detail, rank_accounts
from wardledger.plans.dimensions import (
    appointment_statuses,
    current_providers,
    get_labelled_departments,
    alias_providers_for_role,
    get_non_placeholder_accounts,
)
from wardledger.plans.scope import DEFAULT_SCOPE, ReportScope, open_coverage
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

CHARGE_ROLES = ("service", "billing")


def visit_directory(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the service area's visits for all dates, with provider, department and status.

    Visits that fail to match any one of these dimensions are dropped.
    """
    coverage = open_coverage(spark, source, scope)
    warehouse = coverage.warehouse
    join_key = "provider_durable_key"
    providers = alias_providers_for_role(
        current_providers(spark, warehouse), "appt", join_key
    )
    return (
        lookup(warehouse["visits"], providers, join_key)
        .join(broadcast_if_small(get_labelled_departments(coverage)), "department_key")
        .join(broadcast_if_small(appointment_statuses(spark, warehouse)), "profile_key")
        .select(
            "visit_key", "date_key", "appt_provider", "department", "location", "status"
        )
    )


def visits_beside_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each visit matches its encounter on patient, provider and date."""
    warehouse = open_warehouse(spark, source)
    columns = {
        "patient": "patient_durable_key",
        "provider": "provider_durable_key",
        "day": "date_key",
    }
    visits = warehouse["visits"].select("visit_key", "encounter_key", *columns.values())
    encounters = warehouse["encounters"].select("encounter_key", *columns.values())
    return lookup(
        visits, encounters.toDF("encounter_key", *columns), "encounter_key"
    ).selectExpr(
        "visit_key",
        "encounter_key",
        *(f"{column} <=> {alias} AS same_{alias}" for alias, column in columns.items()),
    )


def charges_after_encounter_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return charges with a service date after the encounter date, as in an inpatient stay.

    Charges on placeholder encounters are excluded.
    """
    warehouse = open_warehouse(spark, source)
    charges = warehouse.charges().filter("encounter_key > 0")
    charges = charges.select(
        "encounter_key", "transaction_key", "amount", "service_date_key"
    )
    dates = warehouse["encounters"].selectExpr(
        "encounter_key", "date_key AS encounter_date_key"
    )
    return lookup(charges, dates, "encounter_key").filter(
        "service_date_key > encounter_date_key"
    )


def area_postings(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the ledger rows of the service area's departments, for all dates.

    Rows without a matching encounter are dropped.
    """
    coverage = open_coverage(spark, source, scope)
    warehouse = coverage.warehouse
    ledger = warehouse["billing_transactions"]
    area_departments = broadcast_if_small(
        coverage.within_area(warehouse["departments"])
    )
    area_ledger = ledger.join(area_departments, "department_key", "left_semi")
    encounters = warehouse["encounters"].select("encounter_key")
    return lookup(area_ledger, encounters, "encounter_key", "left_semi").select(
        ledger.columns
    )


def charge_providers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each charge with its service and billing providers and their specialties."""
    columns = [
        f"{role}_provider{suffix}"
        for role in CHARGE_ROLES
        for suffix in ("", "_specialty")
    ]
    charges = charges_with_providers(open_warehouse(spark, source))
    return charges.select("transaction_key", *columns)


def encounter_record_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each encounter with the patient's current MRN, one row per current patient version."""
    warehouse = open_warehouse(spark, source)
    encounters = warehouse["encounters"].select("patient_durable_key", "encounter_key")
    mrns = warehouse.current("patients").selectExpr(
        "durable_key AS patient_durable_key", "mrn"
    )
    return lookup(encounters, mrns, "patient_durable_key")


def posting_account_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ledger row with its account ID.

    The ID is null if the account key is null, a placeholder or unmatched.
    """
    warehouse = open_warehouse(spark, source)
    postings = warehouse["billing_transactions"].select(
        "account_key", "transaction_key", "amount"
    )
    return lookup(
        postings, get_non_placeholder_accounts(warehouse), "account_key", "left"
    )


def detail_with_primary_account(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the charge detail with the primary account that each row is reported under.

    A charge group with a null key has no primary account.
    """
    detail = stage(charge_detail(spark, source, scope), "charge-detail")
    top_ranked = rank_accounts(detail).filter("account_rank = 1")
    primary_accounts = top_ranked.selectExpr(
        *SYSTEM_KEYS, "account_key AS primary_account_key"
    )
    return lookup(detail, primary_accounts, SYSTEM_KEYS, "left")


def encounters_without_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return encounters with no matching ledger rows."""
    warehouse = open_warehouse(spark, source)
    posted_keys = warehouse["billing_transactions"].select("encounter_key")
    return lookup(
        warehouse["encounters"], posted_keys, "encounter_key", "left_anti", NO_SKEW
    )


def visit_charge_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each visit with its encounter's charge count and total, or nulls if it has none."""
    warehouse = open_warehouse(spark, source)
    encounter_totals = (
        warehouse.charges()
        .filter("encounter_key > 0")
        .groupBy("encounter_key")
        .agg(nonzero_count().alias("charge_count"), money_sum().alias("amount"))
    )
    visits = warehouse["visits"].select("encounter_key", "visit_key")
    return lookup(visits, encounter_totals, "encounter_key", "left")


def charges_with_providers(warehouse: Warehouse) -> DataFrame:
    """Join the charge keys to ``current_providers`` for both the service and billing roles."""
    join_keys = [f"{role}_provider_durable_key" for role in CHARGE_ROLES]
    charges = warehouse.charges().select("transaction_key", *join_keys)
    skew = SkewProfile(charges, *join_keys)
    providers = current_providers(warehouse.spark, warehouse)
    for role, key in zip(CHARGE_ROLES, join_keys):
        charges = lookup(
            charges, alias_providers_for_role(providers, role), key, skew=skew
        )
    return charges
