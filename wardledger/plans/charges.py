"""Build the charge summary from the ledger: netting, primary accounts, code lists and categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from wardledger.functions.flags import all_present, charge_category
from wardledger.functions.measures import money_sum, ordered_string_agg, sum_where
from wardledger.functions.ordering import descending_nulls_last, ascending_nulls_last
from wardledger.operators.aggregates import sum_by
from wardledger.operators.joins import lookup
from wardledger.operators.sizing import broadcast_if_small, fits_broadcast
from wardledger.operators.skew import (
    SkewHint,
    SkewProfile,
    repartition_if_large,
    task_count,
)
from wardledger.operators.windows import with_window_measures, rank
from wardledger.plans.scope import DEFAULT_SCOPE, Coverage, ReportScope, open_coverage
from wardledger.rules import Rules
from wardledger.sources.warehouse import Source

# Keys of a charge group: the charges that roll up into one report row.
GROUP_KEYS = (
    "service_date_key",
    "patient_durable_key",
    "service_provider_durable_key",
    "billing_provider_durable_key",
    "encounter_key",
    "service_department_key",
)
SYSTEM_KEYS = (*GROUP_KEYS, "billing_system")
DETAIL_KEYS = (*SYSTEM_KEYS, "account_key", "procedure_code")


def charge_detail(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return in-scope charges, netted by charge group, billing system, account and procedure.

    A charge is in scope if its service date is in the reporting window, its posting department is
    in the service area, and it belongs to an existing, non-placeholder encounter.
    """
    coverage = open_coverage(spark, source, scope)
    charges = select_charge_detail(coverage)
    return filter_known_encounters(net_charges(charges), coverage, charges)


def ranked_accounts(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank accounts by total amount per charge group and billing system. Rank 1 is primary."""
    coverage = open_coverage(spark, source, scope)
    charges = select_charge_detail(coverage)
    return filter_known_encounters(rank_accounts(charges), coverage, charges)


def charge_summary(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return one row per charge group, with separate professional and hospital billing columns."""
    coverage = open_coverage(spark, source, scope)
    charges = select_charge_detail(coverage)
    return filter_known_encounters(
        summarise_charges(net_charges(charges), coverage.rules), coverage, charges
    )


def encounter_charge_category(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each charged encounter's charge count per billing system and its charge category."""
    coverage = open_coverage(spark, source, scope)
    charges = select_charge_detail(coverage)
    categories = categorise_encounters(with_system_counts(charges, coverage.rules))
    return filter_known_encounters(categories, coverage, charges)


def select_charge_detail(
    coverage: Coverage, ledger: DataFrame | None = None
) -> DataFrame:
    """Select the detail columns for charges in the reporting window and area, without netting.

    The encounter existence check is deferred to ``filter_known_encounters``, which then has far
    fewer rows to look up. The report skips that check because it already joins to encounters.
    """
    rules = coverage.rules
    ledger = coverage.warehouse["billing_transactions"] if ledger is None else ledger
    return filter_charges_in_scope(coverage, ledger).select(
        *coverage.tags,
        *GROUP_KEYS,
        rules.comparable("billing_system").alias("billing_system"),
        "account_key",
        rules.comparable("procedure_code").alias("procedure_code"),
        "amount",
        "quantity",
        charge_count(),
    )


def filter_charges_in_scope(coverage: Coverage, ledger: DataFrame) -> DataFrame:
    """Filter the ledger to the charges used by ``select_charge_detail``, keeping all columns."""
    departments = coverage.within_area(coverage.warehouse["departments"])
    departments = broadcast_if_small(
        departments.selectExpr("department_key AS owner", *coverage.area_tags)
    )
    charges = ledger.filter(coverage.rules.is_charge() & (col("encounter_key") > 0))
    return coverage.within_window(charges, "service_date_key").join(
        departments,
        expr("department_key = owner"),
        "inner" if coverage.area_tags else "left_semi",
    )


def charge_count() -> Column:
    """Return the row-level ``charge_count``: 0 if the amount is 0 or null, otherwise 1."""
    return expr("if(amount != 0, 1L, 0L) AS charge_count")


def filter_known_encounters(
    df: DataFrame, coverage: Coverage, charges: DataFrame
) -> DataFrame:
    """Filter ``df``, derived from ``charges``, to rows whose encounter exists in the warehouse."""
    encounters = coverage.warehouse["encounters"]
    join_key = "encounter_key"
    skew = SkewProfile(charges, join_key)
    # Check the full table's size: Spark estimates the key column alone at 1-2 bytes per row and
    # would broadcast millions of keys.
    may_broadcast = fits_broadcast(encounters)
    encounter_keys = encounters.select(join_key)
    num_tasks = task_count(charges, encounters)
    matched_df = lookup(
        df,
        encounter_keys,
        join_key,
        "left_semi",
        skew,
        may_broadcast=may_broadcast,
        tasks=num_tasks,
    )
    return matched_df.select(df.columns)


def net_charges(
    charges: DataFrame, tags: Sequence[str] = (), skew: SkewHint = None
) -> DataFrame:
    """Net charges to one row per detail key. Safe to apply to already netted rows."""
    aggregations = [
        money_sum().alias("amount"),
        F.sum("quantity").alias("quantity"),
        F.sum("charge_count").alias("charge_count"),
    ]
    return sum_by(
        charges, [*tags, *DETAIL_KEYS], aggregations, skew, dealt_by=GROUP_KEYS
    )


def primary_account_order() -> list[Column]:
    """Return the primary account sort order: highest ``account_amount``, then lowest key."""
    return [
        *descending_nulls_last("account_amount"),
        *ascending_nulls_last("account_key"),
    ]


def rank_accounts(charges: DataFrame) -> DataFrame:
    """Sum raw or netted charges by account, then rank accounts per charge group and system."""
    skew = SkewProfile(charges, SYSTEM_KEYS)
    by_account = repartition_if_large(charges, SYSTEM_KEYS, skew).groupBy(
        *SYSTEM_KEYS, "account_key"
    )
    account_totals = by_account.agg(money_sum().alias("account_amount"))
    return with_window_measures(
        account_totals,
        SYSTEM_KEYS,
        primary_account_order(),
        {"account_rank": rank()},
        skew,
    ).withColumn("account_rank", col("account_rank").cast("int"))


def summarise_charges(
    netted_charges: DataFrame, rules: Rules, tags: Sequence[str] = ()
) -> DataFrame:
    """Aggregate netted charges to one row per charge group, using a single shuffle.

    For each billing system, the row has the primary account, the totals across all accounts and
    the procedure codes in descending order of amount. A group with a null key is not billable and
    gets totals only.

    Partitioning on the full group key spreads a hot encounter across its patients and dates. Each
    group shuffles one row per code list entry, regardless of how many charges it has.
    """
    group_keys = [*tags, *GROUP_KEYS]
    group_window = Window.partitionBy(*group_keys).orderBy(
        "billing_system", "account_key"
    )
    account_window = group_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_billable = all_present(*GROUP_KEYS)
    has_quantity = expr("quantity != 0")
    account_sort_key = struct(primary_account_order())
    code = col("procedure_code")
    code_order = descending_nulls_last("amount")

    measures = {}
    for prefix, in_system in rules.systems().items():
        is_billable_in_system = in_system & is_billable
        measures |= {
            f"{prefix}_account_key": F.min(
                when(is_billable_in_system, account_sort_key)
            ).account_key,
            f"{prefix}_amount": sum_where("amount", in_system),
            f"{prefix}_quantity": sum_where("quantity", in_system),
            f"{prefix}_count": sum_where("charge_count", in_system),
            f"{prefix}_codes": ordered_string_agg(
                code, code_order, is_billable_in_system & has_quantity
            ),
        }
    return (
        netted_charges.withColumn(
            "account_amount", F.sum("amount").over(account_window)
        )
        .groupBy(group_keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def sum_by_system(charges: DataFrame, rules: Rules, keys: Sequence[str]) -> DataFrame:
    """Sum each billing system's amount, quantity and count by key, from raw or netted charges."""
    aggregations = []
    for prefix, in_system in rules.systems().items():
        aggregations += [
            money_sum(where=in_system).alias(f"{prefix}_amount"),
            sum_where("quantity", in_system).alias(f"{prefix}_quantity"),
            sum_where("charge_count", in_system).alias(f"{prefix}_count"),
        ]
    return charges.groupBy(*keys).agg(*aggregations)


def with_system_counts(charges: DataFrame, rules: Rules) -> DataFrame:
    """Add the summary's ``pb_count`` and ``hb_count`` columns to raw or netted charges."""
    count = col("charge_count")
    return charges.withColumns(
        {
            f"{prefix}_count": when(in_system, count)
            for prefix, in_system in rules.systems().items()
        }
    )


def sum_system_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``pb_count`` and ``hb_count`` to ``keys`` from any finer grain."""
    return counts_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("pb_count", "hb_count"))
    )


def categorise_encounters(counts_df: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
    """Categorise each encounter by its charge counts. Reversed charges are still counted."""
    category = charge_category(col("pb_count"), col("hb_count"))
    return sum_system_counts(counts_df, [*tags, "encounter_key"]).withColumn(
        "charge_category", category
    )
