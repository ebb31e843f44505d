"""Billing account summaries, running balances and receivables aging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    grouping,
    least,
    lit,
    to_date,
    when,
)

from wardledger.functions.flags import first_match
from wardledger.functions.measures import (
    MONEY_TYPE,
    money_sum,
    money_sum_or_zero,
    ordered_string_agg,
)
from wardledger.functions.ordering import descending_nulls_last, ascending_nulls_last
from wardledger.operators.aggregates import deduplicate_transactions
from wardledger.operators.joins import lookup
from wardledger.operators.skew import NO_SKEW
from wardledger.operators.windows import with_window_measures, rank, running_sum
from wardledger.plans.scope import DEFAULT_AS_OF
from wardledger.sources.warehouse import Source, open_warehouse

# Receivables aging buckets mapped to their minimum age in days, in ascending order.
AGING_BUCKETS = {
    "due_0_to_30": 0,
    "due_31_to_60": 31,
    "due_61_to_90": 61,
    "due_over_90": 91,
}


def account_billing_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's totals by transaction type, balance and procedures ordered by amount.

    Amounts keep their stored sign. Procedures with a net quantity of zero are not listed.
    """
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    ledger_df = warehouse["billing_transactions"].filter("account_key > 0")
    transaction_types = {
        "charged": rules.charge,
        "paid": rules.payment,
        "adjusted": rules.adjustment,
        "refunded": rules.refund,
    }
    item_keys = ["account_key", "transaction_type", "procedure_code"]
    is_nonzero_charge = rules.is_charge() & (col("quantity") != 0)
    procedure_codes = ordered_string_agg(
        col("procedure_code"), descending_nulls_last("amount"), is_nonzero_charge
    )
    # Grouping sets produce per-item totals and per-encounter rows with null totals in one pass.
    is_item_row = grouping("encounter_key") == 1
    summary_df = (
        deduplicate_transactions(
            ledger_df, *item_keys, "encounter_key", "amount", "quantity"
        )
        .groupingSets(
            [item_keys, ["account_key", "encounter_key"]], *item_keys, "encounter_key"
        )
        .agg(
            *(
                when(is_item_row, F.sum(name)).alias(name)
                for name in ("amount", "quantity")
            )
        )
        .groupBy("account_key")
        .agg(
            *(
                money_sum(
                    where=rules.is_any("transaction_type", transaction_type)
                ).alias(name)
                for name, transaction_type in transaction_types.items()
            ),
            money_sum_or_zero().alias("balance"),
            count_if(col("encounter_key") > 0).alias("encounter_count"),
            procedure_codes.alias("codes"),
        )
    )
    return lookup(
        summary_df, warehouse["accounts"], "account_key", "left", NO_SKEW
    ).select(
        "account_key",
        "account_id",
        *transaction_types,
        "balance",
        "encounter_count",
        "codes",
    )


def account_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's running balance, ordered by posting time with nulls last."""
    ledger_df = open_warehouse(spark, source)["billing_transactions"].filter(
        "account_key > 0"
    )
    return with_window_measures(
        ledger_df.select("transaction_key", "account_key", "posted_at", "amount"),
        "account_key",
        [*ascending_nulls_last("posted_at"), col("transaction_key")],
        {"entry_number": rank(), "balance": running_sum(col("amount"))},
        once_per="transaction_key",
    ).withColumn("balance", col("balance").cast(MONEY_TYPE))


def receivables_aging(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each account's outstanding balance at the end of ``as_of``, split by aging bucket.

    A credit that references an earlier debit on its account, such as a reversal, is netted against
    that debit. Other credits and any excess are applied oldest first (FIFO), leaving the newest
    debits unpaid. Refunds and reposted charges count as new debits. Undated postings are excluded.
    """
    ledger_df = open_warehouse(spark, source)["billing_transactions"]
    age_days = datediff(lit(as_of), to_date("posted_at"))
    is_debit = col("amount") > 0
    item_key = coalesce(when(col("amount") < 0, col("corrects_key")), "transaction_key")
    posted_df = ledger_df.filter((col("account_key") > 0) & (age_days >= 0))
    items_df = (
        deduplicate_transactions(
            posted_df, "account_key", "amount", item_key.alias("item"), "posted_at"
        )
        .groupBy("account_key", "item")
        .agg(
            F.sum("amount").alias("amount"),
            F.max(when(is_debit, age_days)).alias("age"),
        )
    )
    bucket = first_match(
        [
            (items_df.age >= min_days, name)
            for name, min_days in reversed(AGING_BUCKETS.items())
        ]
    )
    accounts_df = (
        items_df.groupBy("account_key")
        .agg(
            money_sum_or_zero().alias("balance"),
            *(
                money_sum_or_zero(where=is_debit & (bucket == name)).alias(name)
                for name in AGING_BUCKETS
            ),
        )
        .filter("balance > 0")
    )
    remaining_balance = col("balance")
    bucket_cols = []
    for name in AGING_BUCKETS:
        bucket_cols.append(greatest(least(name, remaining_balance), lit(0)).alias(name))
        remaining_balance -= col(name)
    return accounts_df.select("account_key", "balance", *bucket_cols)
