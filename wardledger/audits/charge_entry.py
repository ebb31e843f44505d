"""Charge entry audits: duplicates, price outliers and sampling for coding review."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, least, lit, xxhash64

from wardledger.functions.flags import all_present, first_match
from wardledger.operators.aggregates import top_n_per_group, deduplicate_transactions
from wardledger.operators.joins import lookup
from wardledger.operators.quantiles import histogram_quantiles
from wardledger.operators.skew import NO_SKEW, SkewProfile
from wardledger.operators.windows import with_group_totals
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, open_warehouse

DUPLICATE_KEY_COLUMNS = (
    "encounter_key",
    "service_date_key",
    "patient_durable_key",
    "service_provider_durable_key",
    "billing_system",
    "procedure_code",
    "quantity",
    "amount",
)


def duplicate_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely duplicate charges that have not been corrected.

    Charges are duplicates if they match on all ``DUPLICATE_KEY_COLUMNS``. The one with the lowest
    transaction key is treated as the original and the others are returned. Redelivered rows of the
    same transaction do not count as duplicate charges.
    """
    warehouse = open_warehouse(spark, source)
    charges = warehouse.charges().filter("amount > 0 AND encounter_key > 0")
    charges = charges.filter(all_present(*DUPLICATE_KEY_COLUMNS))
    corrected_keys = warehouse["billing_transactions"].selectExpr(
        "corrects_key AS transaction_key"
    )
    uncorrected_charges = lookup(
        deduplicate_transactions(charges, *DUPLICATE_KEY_COLUMNS),
        corrected_keys.dropna(),
        "transaction_key",
        "left_anti",
        NO_SKEW,
    )
    charges_with_counts = with_group_totals(
        uncorrected_charges,
        DUPLICATE_KEY_COLUMNS,
        {"original_key": F.min("transaction_key"), "twin_count": count("*")},
        SkewProfile(charges, DUPLICATE_KEY_COLUMNS),
    )
    return charges_with_counts.filter("transaction_key > original_key").select(
        "transaction_key",
        "original_key",
        "encounter_key",
        "procedure_code",
        "amount",
        "twin_count",
    )


def unit_price_outliers(
    spark: SparkSession, source: Source, factor: int = 5, min_charges: int = 5
) -> DataFrame:
    """Find charges priced more than ``factor`` times above or below their procedure's median.

    Procedures with fewer than ``min_charges`` charges are skipped. Exact medians are computed from
    a unit price histogram, so no task has to hold all of a procedure's charges.
    """
    charges = open_warehouse(spark, source).charges()
    charges = charges.filter(
        "amount > 0 AND quantity > 0 AND procedure_code IS NOT NULL"
    )
    # Skip the expensive decimal division in the common case where quantity is 1.
    unit_price = expr(
        "if(quantity = 1, amount, CAST(amount / quantity AS DECIMAL(18, 2)))"
    )
    charge_prices = charges.select(
        "transaction_key", "procedure_code", unit_price.alias("unit_price")
    )
    price_counts = (
        deduplicate_transactions(charge_prices)
        .groupBy("procedure_code", "unit_price")
        .count()
    )
    histogram = stage(price_counts, "price-histogram")
    procedure_medians = histogram_quantiles(
        histogram,
        "procedure_code",
        "unit_price",
        "count",
        {"median_price": Fraction(1, 2)},
        F.sum("count").alias("code_charges"),
        skew=SkewProfile(histogram, "procedure_code"),
    ).filter(col("code_charges") >= min_charges)
    price = col("unit_price")
    median_price = col("median_price")
    direction = first_match(
        [
            (price > median_price * factor, "high"),
            (price * factor < median_price, "low"),
        ]
    )
    return (
        lookup(charge_prices, procedure_medians, "procedure_code")
        .select(
            *charge_prices.columns,
            "median_price",
            "code_charges",
            direction.alias("direction"),
        )
        .filter(isnotnull("direction"))
        .distinct()
    )


def charge_audit_sample(
    spark: SparkSession, source: Source, per_provider: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of charges for a coding audit, stratified by billing provider.

    Charges are ranked by a hash of the seed and transaction key, so the sample is independent of
    row order and changes with the seed. ``weight`` is the number of charges each row represents.
    """
    provider_key = "billing_provider_durable_key"
    charges = (
        open_warehouse(spark, source)
        .charges()
        .filter(f"amount > 0 AND {provider_key} > 0")
    )
    # distinct() prevents column pruning, so sampling and counting reuse the same shuffle.
    population = charges.select(
        "transaction_key", provider_key, "encounter_key", "procedure_code", "amount"
    ).distinct()
    sample_order = [xxhash64(lit(seed), "transaction_key"), col("transaction_key")]
    sample = top_n_per_group(
        population, provider_key, sample_order, per_provider, "draw"
    )
    provider_counts = population.groupBy(provider_key).agg(
        count("*").alias("provider_charges")
    )
    weight = col("provider_charges") / least("provider_charges", lit(per_provider))
    return sample.join(provider_counts, provider_key).select(
        *population.columns, "provider_charges", weight.alias("weight")
    )
