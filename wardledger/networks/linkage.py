"""Transitive record linkage for patients, billing cases and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from wardledger.functions.measures import MONEY_TYPE, or_zero
from wardledger.operators.aggregates import deduplicate_transactions
from wardledger.operators.graphs import connected_components, find_tree_roots
from wardledger.operators.joins import with_key_exists_flag, lookup
from wardledger.operators.skew import NO_SKEW, SkewProfile
from wardledger.operators.windows import with_group_totals
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, open_warehouse


def patient_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group patient keys that identify the same person, based on MRNs shared by their versions.

    ``group_key`` is the lowest key in the group. Blank and placeholder MRNs are not matched.
    """
    warehouse = open_warehouse(spark, source)
    patients = warehouse["patients"].filter("durable_key > 0")
    mrn = col("mrn")
    patients_with_mrn = patients.filter(
        (mrn != "") & ~mrn.startswith(warehouse.rules.placeholder_prefix)
    )
    # Link each patient to the lowest key with the same MRN to avoid generating all pairs.
    edges = with_group_totals(
        patients_with_mrn, "mrn", {"first_holder": F.min("durable_key")}
    )
    components = connected_components(edges.select("durable_key", "first_holder"))
    patient_keys = patients.select("durable_key").distinct()
    return lookup(patient_keys, components, "durable_key", "left", NO_SKEW).selectExpr(
        "durable_key",
        "coalesce(group_key, durable_key) AS group_key",
        "coalesce(group_size, 1) AS group_size",
    )


def billing_case_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group encounters connected through shared accounts into billing cases.

    Return each encounter with its case's lowest encounter key, encounter count, account count and
    total charges.
    """
    charges = (
        open_warehouse(spark, source)
        .charges()
        .filter("encounter_key > 0 AND account_key > 0")
    )
    encounter_accounts = (
        deduplicate_transactions(charges, "encounter_key", "account_key", "amount")
        .groupBy("encounter_key", "account_key")
        .agg(F.sum("amount").alias("amount"))
    )
    first_encounter_agg = {"first_encounter": F.min("encounter_key")}
    skew = SkewProfile(charges, "account_key")
    encounter_accounts = stage(
        with_group_totals(encounter_accounts, "account_key", first_encounter_agg, skew),
        "case-links",
    )
    cases = connected_components(
        encounter_accounts.select("encounter_key", "first_encounter")
    )
    # Each account belongs to one case, so counting it at its first encounter counts it once.
    encounters = encounter_accounts.groupBy("encounter_key").agg(
        expr("count_if(encounter_key = first_encounter) AS accounts"),
        or_zero(F.sum("amount")).alias("amount"),
    )
    case_encounters = lookup(
        encounters, cases, "encounter_key", "left", NO_SKEW
    ).withColumn("group_key", coalesce("group_key", "encounter_key"))
    totals = {
        "case_encounters": count("*"),
        "case_accounts": F.sum("accounts"),
        "case_amount": F.sum("amount"),
    }
    return with_group_totals(
        case_encounters, "group_key", totals, SkewProfile(cases, "group_key")
    ).select(
        "encounter_key",
        col("group_key").alias("case_key"),
        "case_encounters",
        "case_accounts",
        col("case_amount").cast(MONEY_TYPE),
    )


def correction_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace reversals and repostings to their original transaction and net each chain's amounts.

    A correction must reference an existing transaction with a lower key; any other reference is
    ignored, which also rules out cycles. Transactions outside any chain are omitted.
    """
    ledger = open_warehouse(spark, source)["billing_transactions"].selectExpr(
        "transaction_key",
        "if(corrects_key < transaction_key, corrects_key, NULL) AS parent",
        "amount",
    )
    flagged = with_key_exists_flag(
        ledger, "transaction_key", ledger.select("parent").dropna(), "is_parent"
    )
    nodes = stage(
        flagged.filter("is_parent OR parent IS NOT NULL").distinct(), "corrections"
    )
    parents = nodes.filter("is_parent").selectExpr("transaction_key AS parent")
    edges = lookup(nodes.filter("parent IS NOT NULL"), parents, "parent", "left_semi")
    paths = find_tree_roots(edges.select("transaction_key", "parent"))
    paths = paths.toDF("transaction_key", "root_key", "depth")
    chain_members = (
        lookup(nodes, paths, "transaction_key", "left", NO_SKEW)
        .filter("is_parent OR root_key IS NOT NULL")
        .selectExpr(
            "transaction_key",
            "coalesce(root_key, transaction_key) AS root_key",
            "coalesce(depth, 0) AS depth",
            f"CAST(coalesce(amount, 0) AS {MONEY_TYPE}) AS amount",
        )
    )
    totals = {"chain_size": count("*"), "chain_amount": F.sum("amount")}
    skew = SkewProfile(paths, "root_key")
    return with_group_totals(chain_members, "root_key", totals, skew).drop("amount")
