"""Jobs that write clustered, validated or enriched copies of the billing ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, trunc, when

from wardledger.functions.flags import all_present, first_failure
from wardledger.functions.measures import money_sum
from wardledger.operators.joins import with_key_exists_flag, lookup
from wardledger.operators.sizing import broadcast_if_small
from wardledger.operators.skew import SkewProfile, with_row_position
from wardledger.plans.dimensions import (
    get_latest_current_providers,
    get_non_placeholder_accounts,
)
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.folders import store
from wardledger.sources.sinks import store_clustered, store_partitioned
from wardledger.sources.warehouse import Source, open_warehouse

LOADED, QUARANTINE = "loaded", "quarantine"
PARTY_KEYS = (
    "patient_durable_key",
    "service_provider_durable_key",
    "billing_provider_durable_key",
)


def ledger_clustered_write(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ledger partitioned by service month and clustered by encounter key.

    This enables partition pruning for date ranges and file skipping for encounter lookups.
    Returns summary statistics for each month written.
    """
    warehouse = open_warehouse(spark, source)
    ledger = warehouse["billing_transactions"]
    dated_df = with_calendar_date(
        ledger, warehouse["dates"], "service_date_key", "service_date", "left"
    )
    stored_df = store_clustered(
        dated_df.select(
            *ledger.columns, trunc("service_date", "month").alias("service_month")
        ),
        warehouse.output_folder(output, "ledger-by-month"),
        keys=["encounter_key"],
        split_by=["service_month"],
    )
    return stored_df.groupBy("service_month").agg(
        count("*").alias("ledger_rows"),
        count_distinct("transaction_key").alias("transaction_count"),
        money_sum().alias("amount"),
        F.min("encounter_key").alias("lowest_encounter_key"),
        F.max("encounter_key").alias("highest_encounter_key"),
    )


def ledger_validated_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate and load transactions, quarantining those the report would drop or leave blank.

    A single write overwrites both ``destination=loaded`` and ``destination=quarantine``, so a
    transaction is never in both. Returns each transaction's copy count and validation outcome.
    """
    warehouse = open_warehouse(spark, source)
    ledger = warehouse["billing_transactions"]
    departments = broadcast_if_small(warehouse["departments"].select("department_key"))
    reference_keys = {
        "encounter_key": warehouse["encounters"].select("encounter_key"),
        "service_date_key": broadcast_if_small(warehouse["dates"].select("date_key")),
        "department_key": departments,
        "service_department_key": departments,
    }
    skew = SkewProfile(ledger, *reference_keys)
    transactions = ledger.groupBy(ledger.columns).agg(count("*").alias("copies"))
    for key, reference_df in reference_keys.items():
        transactions = with_key_exists_flag(
            transactions, key, reference_df, f"has_{key}", skew
        )
    outcome = first_failure(
        [
            ("unknown_date", col("has_service_date_key")),
            ("unknown_encounter", col("has_encounter_key")),
            (
                "unknown_department",
                expr("has_department_key AND has_service_department_key"),
            ),
            ("missing_key", all_present(*PARTY_KEYS)),
            (
                "missing_value",
                all_present("transaction_type", "billing_system", "amount"),
            ),
        ],
        passed=LOADED,
    )
    validated_df = transactions.select(
        *ledger.columns, "copies", outcome.alias("outcome")
    ).withColumn(
        "destination", when(col("outcome") == LOADED, LOADED).otherwise(QUARANTINE)
    )
    stored_df = store_partitioned(
        validated_df, warehouse.output_folder(output, "ledger-load"), "destination"
    )
    return stored_df.select("transaction_key", "copies", "outcome")


def ledger_enriched(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return a copy of the ledger enriched with current names and IDs.

    Each dimension is first reduced to one row per key, so the joins never drop or duplicate rows.
    Large, growing dimensions are joined to the distinct key combinations, which many transactions
    share, so the ledger itself is shuffled only once, before any name columns are added.
    """
    warehouse = open_warehouse(spark, source)
    ledger = warehouse["billing_transactions"]
    providers = get_latest_current_providers(warehouse, "name", "provider_type")
    large_dimensions = [
        warehouse.current("patients")
        .groupBy(col("durable_key").alias("patient_durable_key"))
        .agg(F.max("mrn").alias("patient_mrn")),
        get_non_placeholder_accounts(warehouse),
        warehouse["encounters"].select(
            "encounter_key", "encounter_id", "patient_class"
        ),
        *(
            providers.toDF(
                *(f"{role}_provider_{attr}" for attr in ("durable_key", "name", "type"))
            )
            for role in ("service", "billing")
        ),
    ]
    join_keys = [dimension.columns[0] for dimension in large_dimensions]
    # Joining on a struct is null-safe: null fields compare equal.
    df = with_row_position(ledger).withColumn("parties", struct(join_keys))
    skew = SkewProfile(df, "parties", *join_keys)
    lookup_df = ledger.select(join_keys).distinct()
    for key, dimension in zip(join_keys, large_dimensions):
        lookup_df = lookup(lookup_df, dimension, key, "left", skew)
    lookup_df = lookup_df.withColumn("parties", struct(join_keys)).drop(*join_keys)
    df = lookup(df, lookup_df, "parties", "left", skew)
    for role in ("department", "service_department"):
        department_names = warehouse["departments"].select("department_key", "name")
        department_names = broadcast_if_small(
            department_names.toDF(f"{role}_key", f"{role}_name")
        )
        df = df.join(department_names, f"{role}_key", "left")
    df = with_calendar_date(
        df, warehouse["dates"], "service_date_key", "service_date", "left"
    )
    enriched_df = df.select(
        "transaction_key",
        "transaction_type",
        "amount",
        "service_date",
        "encounter_id",
        "patient_class",
        "patient_mrn",
        "service_provider_name",
        "service_provider_type",
        "billing_provider_name",
        "billing_provider_type",
        "department_name",
        "service_department_name",
        "account_id",
    )
    return store(enriched_df, warehouse.output_folder(output, "ledger-enriched"))
