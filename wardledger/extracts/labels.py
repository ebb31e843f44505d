"""Extracts that prepare text and flags for display and search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, length, lit, overlay, repeat

from wardledger.extracts.lookups import charges_with_providers
from wardledger.functions.flags import any_flag_yn, tri_state_yn
from wardledger.functions.text import concat_ws_strict, remove_token, short_id
from wardledger.plans.dimensions import provider_label
from wardledger.sources.warehouse import Source, open_warehouse


def charge_search_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each charge's two provider labels for search; null if either label is null."""
    search_text = concat_ws_strict("; ", "service_provider", "billing_provider")
    charges = charges_with_providers(open_warehouse(spark, source))
    return charges.select("transaction_key", search_text.alias("provider_search"))


def charge_app_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each charge was performed or billed by an advanced-practice provider."""
    flag = any_flag_yn("service_app_flag", "billing_app_flag")
    charges = charges_with_providers(open_warehouse(spark, source))
    return charges.select("transaction_key", flag.alias("app_service_yn"))


def account_text_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's key and ID as strings short enough for labels."""
    accounts = open_warehouse(spark, source)["accounts"]
    return accounts.select(
        [short_id(col(name)).alias(name) for name in accounts.columns]
    )


def encounter_id_kinds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each encounter's ID type with the technical prefix removed for display."""
    warehouse = open_warehouse(spark, source)
    appointment_type = remove_token("id_type", warehouse.rules.encounter_id_prefix)
    return warehouse["encounters"].select(
        "encounter_key", appointment_type.alias("appointment_type")
    )


def masked_record_numbers(
    spark: SparkSession, source: Source, shown: int = 4
) -> DataFrame:
    """Mask all but the last ``shown`` characters of each current MRN, for printed lists."""
    mask_length = greatest(length("mrn") - shown, lit(0))
    masked_mrn = overlay("mrn", repeat(lit("#"), mask_length), 1, mask_length)
    patients = open_warehouse(spark, source).current("patients")
    return patients.select("durable_key", masked_mrn.alias("masked_mrn"))


def visit_closed_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Label each visit as closed (``Y``), not closed (``N``) or missing the flag (``N/A``)."""
    visits = open_warehouse(spark, source)["visits"]
    return visits.select("visit_key", tri_state_yn(col("closed")).alias("closed_yn"))


def provider_version_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report label for every provider version."""
    warehouse = open_warehouse(spark, source)
    label = provider_label(warehouse.rules).alias("provider")
    return warehouse["providers"].select(
        "provider_key", "durable_key", "valid_from", label
    )
