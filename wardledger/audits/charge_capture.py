"""Audits that reconcile visits with their charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, explode, lit, max_by, when

from wardledger.functions.measures import money_sum, nonzero_count, or_zero
from wardledger.operators.aggregates import (
    deduplicate,
    top_row_per_group,
    deduplicate_transactions,
)
from wardledger.operators.joins import lookup
from wardledger.operators.sizing import broadcast_if_small
from wardledger.operators.skew import SkewProfile
from wardledger.plans.charges import primary_account_order
from wardledger.plans.dimensions import get_non_placeholder_accounts
from wardledger.plans.encounters import filter_attended_visits
from wardledger.sources.warehouse import Source, open_warehouse


def missing_charge_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Find attended visits whose encounter was ``never_charged`` or had its charges ``reversed``."""
    warehouse = open_warehouse(spark, source)
    attended_visits = filter_attended_visits(
        warehouse["visits"].filter("encounter_key > 0"), warehouse
    )
    visits = deduplicate(
        attended_visits, "visit_key", "encounter_key", "department_key", "date_key"
    )
    net_charges = _net_charges_per_encounter(
        warehouse.charges().filter(warehouse.rules.is_reported_system())
    )
    charge_count = or_zero("charge_count")
    return (
        lookup(
            visits,
            net_charges,
            "encounter_key",
            "left",
            SkewProfile(attended_visits, "encounter_key"),
        )
        .select(
            *visits.columns,
            when(charge_count == 0, "never_charged")
            .otherwise("reversed")
            .alias("finding"),
            charge_count.alias("charge_count"),
            or_zero("net_amount").alias("net_amount"),
        )
        .filter("net_amount <= 0")
    )


def unattended_visit_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Find encounters with a positive net charge whose visits were all canceled or missed.

    A visit with a null or unknown status may have taken place, so its encounter is excluded.
    ``status`` comes from the encounter's last visit by ``visit_key``.
    """
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    unattended_statuses = (
        *rules.excluded_statuses,
        *rules.no_show_statuses,
        *rules.left_unseen_statuses,
    )
    profiles = warehouse["appointment_profiles"].filter(
        rules.is_any("status", *unattended_statuses)
    )
    visits = warehouse["visits"].filter("encounter_key > 0")
    unattended_encounters = (
        deduplicate(visits, "visit_key", "encounter_key", "profile_key")
        .join(broadcast_if_small(profiles), "profile_key", "left")
        .groupBy("encounter_key")
        .agg(
            max_by("status", "visit_key").alias("status"),
            count("*").alias("visit_count"),
            count("status").alias("unattended_count"),
        )
        .filter("unattended_count = visit_count")
        .drop("unattended_count")
    )
    net_charges = _net_charges_per_encounter(warehouse.charges()).filter(
        "net_amount > 0"
    )
    return unattended_encounters.join(net_charges, "encounter_key")


def visit_account_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find visits whose recorded account differs from their encounter's primary account.

    The primary account has the highest charge total. Each billing system is checked separately,
    and only if it has charges for the encounter.
    """
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    join_keys = ["encounter_key", "billing_system"]
    charges = warehouse.charges().filter(
        rules.is_reported_system() & (col("encounter_key") > 0)
    )
    billing_system = when(rules.is_professional(), rules.professional).otherwise(
        rules.hospital
    )
    charges = charges.withColumn("billing_system", billing_system)
    account_totals = (
        deduplicate_transactions(charges, *join_keys, "account_key", "amount")
        .groupBy(*join_keys, "account_key")
        .agg(money_sum().alias("account_amount"))
    )
    primary_accounts = lookup(
        top_row_per_group(account_totals, join_keys, primary_account_order()),
        get_non_placeholder_accounts(warehouse),
        "account_key",
        "left",
        SkewProfile(charges, "account_key"),
    )
    visits = warehouse["visits"].filter("encounter_key > 0")
    account_id_by_system = create_map(
        lit(rules.professional), "pb_account_id", lit(rules.hospital), "hb_account_id"
    )
    distinct_visits = deduplicate(
        visits, "visit_key", "encounter_key", "pb_account_id", "hb_account_id"
    )
    visit_accounts = distinct_visits.select(
        "visit_key",
        "encounter_key",
        explode(account_id_by_system).alias("billing_system", "visit_account_id"),
    )
    return (
        lookup(
            visit_accounts,
            primary_accounts,
            join_keys,
            skew=SkewProfile(visits, "encounter_key"),
        )
        .filter("visit_account_id IS DISTINCT FROM account_id")
        .selectExpr(
            "visit_key",
            "billing_system",
            "encounter_key",
            "visit_account_id",
            "account_key AS primary_account_key",
            "account_id AS primary_account_id",
            "account_amount AS primary_amount",
        )
    )


def _net_charges_per_encounter(charges: DataFrame) -> DataFrame:
    return (
        deduplicate_transactions(
            charges.filter("encounter_key > 0"), "encounter_key", "amount"
        )
        .groupBy("encounter_key")
        .agg(nonzero_count().alias("charge_count"), money_sum().alias("net_amount"))
    )
