"""Month-end close: monthly receivable balances per department, reconciled with the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, trunc

from wardledger.functions.flags import first_match
from wardledger.functions.measures import MONEY_TYPE, add_money, money_sum_or_zero
from wardledger.operators.aggregates import deduplicate, deduplicate_transactions
from wardledger.operators.unions import union_by_name
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.folders import stage, store
from wardledger.sources.sinks import store_partitioned
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

MONTH = "posting_month"
BALANCE_KEYS = ("department_key", "billing_system")
MOVEMENTS = (
    "charges",
    "late_charges",
    "payments",
    "adjustments",
    "refunds",
    "other_amount",
)


class OutOfBalanceError(RuntimeError):
    """Raised when a month's closing balances do not reconcile with the ledger."""


def ledger_month_close(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write the opening balance, movements and closing balance per department and month.

    Balances are tracked separately per billing system, with a row for every calendar month from
    the first posting to the ledger's latest month. A charge is late if its service date precedes
    its posting month. Transactions are deduplicated; those with a null ``posted_at`` are written
    to ``quarantine``.

    The job fails before writing output if any month does not reconcile with the ledger. If
    ``month`` is set, only that partition of ``balances`` is overwritten. Returns the stored table.
    """
    warehouse = open_warehouse(spark, source)
    output = warehouse.output_folder(output, "month-close")
    ledger = warehouse["billing_transactions"]
    movements = stage(_aggregate_movements(warehouse), "movements")
    months = _get_closed_months(warehouse["dates"], movements)
    if month is not None and month not in months:
        raise ValueError(f"{month} is not the first day of a month that can be closed")
    balances = stage(roll_forward(movements, months), "balances")
    reconcile_with_ledger(balances, ledger, months)

    store(
        deduplicate(ledger.filter(isnull("posted_at")), "transaction_key"),
        f"{output}/quarantine",
    )
    if month is None:
        return store_partitioned(balances, f"{output}/balances", MONTH)
    store(
        balances.filter(col(MONTH) == month).drop(MONTH),
        f"{output}/balances/{MONTH}={month}",
    )
    return (
        spark.read.schema(balances.schema)
        .parquet(f"{output}/balances")
        .select(balances.columns)
    )


def roll_forward(movements: DataFrame, months: list[date]) -> DataFrame:
    """Compute running balances over all movements and return the rows for ``months``."""
    first_months = movements.groupBy(*BALANCE_KEYS).agg(F.min(MONTH).alias("first"))
    month_spine = first_months.withColumn(
        MONTH, explode(lit(months).cast("array<date>"))
    )
    monthly = (
        union_by_name([movements, month_spine.filter(col(MONTH) >= col("first"))])
        .groupBy(MONTH, *BALANCE_KEYS)
        .agg(*(money_sum_or_zero(name).alias(name) for name in MOVEMENTS))
    )
    net_change = add_money(*MOVEMENTS)
    closing_balance = F.sum(net_change).over(
        Window.partitionBy(*BALANCE_KEYS).orderBy(MONTH)
    )
    return monthly.select(
        MONTH,
        *BALANCE_KEYS,
        (closing_balance - net_change).cast(MONEY_TYPE).alias("opening_balance"),
        *MOVEMENTS,
        closing_balance.cast(MONEY_TYPE).alias("closing_balance"),
    ).filter(col(MONTH).isin(months))


def reconcile_with_ledger(
    balances: DataFrame, ledger: DataFrame, months: list[date]
) -> None:
    """Validate each month's closing balances against totals computed directly from the ledger."""
    posted = ledger.withColumn(MONTH, trunc("posted_at", "month")).filter(
        isnotnull(MONTH)
    )
    totals = (
        deduplicate_transactions(posted, MONTH, "amount")
        .groupBy(MONTH)
        .agg(money_sum_or_zero())
    )
    ledger_totals = dict(totals.collect())
    closing_totals = dict(
        balances.groupBy(MONTH).agg(F.sum("closing_balance")).collect()
    )
    for month in months:
        expected = sum(
            amount
            for posting_month, amount in ledger_totals.items()
            if posting_month <= month
        )
        if closing_totals.get(month, 0) != expected:
            raise OutOfBalanceError(
                f"{month:%Y-%m} closes at {closing_totals.get(month)}, not at {expected}"
            )


def _aggregate_movements(warehouse: Warehouse) -> DataFrame:
    rules = warehouse.rules
    posted = warehouse["billing_transactions"].filter(isnotnull("posted_at"))
    posted = with_calendar_date(
        posted, warehouse["dates"], "service_date_key", "service_date", "left"
    )
    month = trunc("posted_at", "month")
    cases = [
        (rules.is_charge() & (col("service_date") < month), "late_charges"),
        (rules.is_charge(), "charges"),
        (rules.is_any("transaction_type", rules.payment), "payments"),
        (rules.is_any("transaction_type", rules.adjustment), "adjustments"),
        (rules.is_any("transaction_type", rules.refund), "refunds"),
    ]
    movement_type = first_match(cases, "other_amount").alias("movement")
    postings = deduplicate_transactions(
        posted, *BALANCE_KEYS, "amount", month.alias(MONTH), movement_type
    )
    agg_exprs = [
        money_sum_or_zero(where=col("movement") == name).alias(name)
        for name in MOVEMENTS
    ]
    return postings.groupBy(MONTH, *BALANCE_KEYS).agg(*agg_exprs)


def _get_closed_months(dates: DataFrame, movements: DataFrame) -> list[date]:
    latest_month = movements.agg(F.max(MONTH)).first()[0]
    months = dates.select(trunc("date_value", "month").alias(MONTH)).distinct()
    return sorted(
        month for (month,) in months.filter(col(MONTH) <= lit(latest_month)).collect()
    )
