"""Forecast cash collections from open accounts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log10,
    to_date,
    when,
)

from wardledger.functions.flags import first_match
from wardledger.functions.measures import money_sum_or_zero
from wardledger.models.learning import with_smoothed_mean
from wardledger.operators.aggregates import deduplicate_transactions
from wardledger.plans.scope import DEFAULT_AS_OF
from wardledger.rules import Rules
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, open_warehouse

# Features that segment open accounts, ordered from most to least predictive.
SEGMENT_COLUMNS = ("payment_state", "weeks_since_charge", "size_class")
MAX_AGE_WEEKS = 12
# Payments also cover later charges, so collections can exceed the balance. Cap the rate so that
# tiny balances do not produce extreme training targets.
MAX_COLLECTION_RATE = 2.0


def collections_forecast(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Predict payments over the next ``days`` for each account owing money at the end of ``as_of``.

    The model trains on the accounts that were open ``days`` days earlier, and estimates the share
    of their balance collected since, segmented by payment state, age of the latest charge and
    balance size. ``paid_amount`` is the actual outcome, included for evaluation;
    ``expected_amount`` does not depend on any posting after ``as_of``.
    """
    warehouse = open_warehouse(spark, source)
    ledger = warehouse["billing_transactions"].withColumn("day", to_date("posted_at"))
    posted = ledger.filter(
        (col("account_key") > 0) & (col("day") <= as_of + timedelta(days))
    )
    postings = deduplicate_transactions(
        posted, "account_key", "transaction_type", "amount", "day"
    )
    snapshot_postings = postings.withColumn(
        "as_of", explode(lit([as_of - timedelta(days), as_of]))
    )
    accounts = stage(
        _open_accounts(snapshot_postings, days, warehouse.rules), "open-accounts"
    )

    balance = col("balance").cast("double")
    rate = least(
        greatest(col("paid_amount") / balance, lit(0.0)), lit(MAX_COLLECTION_RATE)
    )
    training = accounts.filter(col("as_of") < as_of).withColumn("rate", rate)
    scored = with_smoothed_mean(
        training,
        accounts.filter(col("as_of") == as_of),
        "rate",
        SEGMENT_COLUMNS,
        "expected",
    )
    expected_amount = (col("expected") * balance).alias("expected_amount")
    return scored.select("account_key", "balance", "paid_amount", expected_amount)


def _open_accounts(postings: DataFrame, days: int, rules: Rules) -> DataFrame:
    """Return the accounts open on each ``as_of`` date, with their features and later payments."""
    age = datediff("as_of", "day")
    is_posted = age >= 0
    is_payment = rules.is_any("transaction_type", rules.payment)
    is_positive_charge = rules.is_charge() & (col("amount") > 0)
    accounts = postings.groupBy("account_key", "as_of").agg(
        money_sum_or_zero(where=is_posted).alias("balance"),
        (-money_sum_or_zero(where=is_payment & age.between(-days, -1))).alias(
            "paid_amount"
        ),
        F.min(when(is_posted & is_positive_charge, age)).alias("charge_age"),
        F.min(when(is_posted & is_payment, age)).alias("payment_age"),
    )
    payment_states = [
        (isnull("payment_age"), "never paid"),
        (col("payment_age") > col("charge_age"), "charged since the last payment"),
    ]
    return accounts.filter("balance > 0").withColumns(
        {
            "payment_state": first_match(payment_states, "paid in part"),
            "weeks_since_charge": least(expr("charge_age DIV 7"), lit(MAX_AGE_WEEKS)),
            "size_class": floor(2 * log10("balance")),
        }
    )
