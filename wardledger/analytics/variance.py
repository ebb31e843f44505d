"""Price-volume-mix analysis of month-over-month changes in department charges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc, when

from wardledger.functions.measures import (
    MONEY_TYPE,
    money_sum_or_zero,
    or_zero,
    sum_where,
)
from wardledger.operators.aggregates import deduplicate_transactions
from wardledger.sources.calendar import with_calendar_date
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, open_warehouse

MONTH_COLUMN = "service_month"
GROUP_KEYS = ("service_department_key", "billing_system")

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def charge_variance_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each department's monthly charge variance into volume, mix, price and other.

    A procedure is continuing if its net quantity is positive in both months. For these, ``volume``
    is the effect of the change in total quantity at the prior mix and prices, ``mix`` is the effect
    of shifts between procedures at prior prices, and ``price`` is the remainder. ``other`` covers
    new, discontinued and uncoded procedures. The four effects sum exactly to the total change.
    """
    warehouse = open_warehouse(spark, source)
    charges = warehouse.charges().filter(warehouse.rules.is_reported_system())
    charges = with_calendar_date(charges, warehouse["dates"], "service_date_key", "day")
    grain_columns = [MONTH_COLUMN, *GROUP_KEYS, "procedure_code"]
    charges = charges.withColumn(MONTH_COLUMN, trunc("day", "month"))
    monthly_totals = stage(
        deduplicate_transactions(charges, *grain_columns, "amount", "quantity")
        .groupBy(grain_columns)
        .agg(
            money_sum_or_zero().alias("amount"),
            F.sum(col("quantity").cast(_INTEGER_DECIMAL_TYPE)).alias("units"),
        ),
        "procedure-months",
    )
    min_month, max_month = monthly_totals.agg(
        F.min(MONTH_COLUMN), F.max(MONTH_COLUMN)
    ).first()

    measures = ["amount", "units", "prior_amount", "prior_units"]
    stack_expr = f"""stack(2,
        {MONTH_COLUMN}, amount, units, NULL, NULL,
        add_months({MONTH_COLUMN}, 1), NULL, NULL, amount, units
    ) AS ({MONTH_COLUMN}, {", ".join(measures)})"""
    month_over_month = (
        monthly_totals.selectExpr(*grain_columns[1:], stack_expr)
        .filter(
            (col(MONTH_COLUMN) > lit(min_month)) & (col(MONTH_COLUMN) <= lit(max_month))
        )
        .groupBy(grain_columns)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    is_continuing = expr("procedure_code IS NOT NULL AND units > 0 AND prior_units > 0")
    at_old_prices = _scale_amount(*map(col, ("prior_amount", "units", "prior_units")))
    prior_total = money_sum_or_zero("prior_amount", is_continuing)
    current_total = money_sum_or_zero("amount", is_continuing)
    at_old_mix = _scale_amount(
        prior_total,
        sum_where("units", is_continuing),
        sum_where("prior_units", is_continuing),
    )
    bridge_totals = month_over_month.groupBy(MONTH_COLUMN, *GROUP_KEYS).agg(
        money_sum_or_zero("prior_amount").alias("prior_amount"),
        money_sum_or_zero().alias("amount"),
        prior_total.alias("before"),
        or_zero(at_old_mix).alias("at_old_mix"),
        or_zero(F.sum(when(is_continuing, at_old_prices))).alias("at_old_prices"),
        current_total.alias("after"),
    )
    return bridge_totals.selectExpr(
        MONTH_COLUMN,
        *GROUP_KEYS,
        "prior_amount",
        "amount",
        "at_old_mix - before AS volume_effect",
        "at_old_prices - at_old_mix AS mix_effect",
        "after - at_old_prices AS price_effect",
        "(amount - prior_amount) - (after - before) AS other_effect",
    )


def _scale_amount(amount: Column, units: Column, prior_units: Column) -> Column:
    """Return ``amount * units / prior_units``, rounded to the cent with ties away from zero.

    Quantities must be positive. The remainder is subtracted before dividing because Spark would
    otherwise round the quotient to six decimal places first.
    """
    numerator = (F.abs(amount) * 200).cast(_INTEGER_DECIMAL_TYPE) * units + prior_units
    cents = (numerator - numerator % (2 * prior_units)) / (2 * prior_units)
    return (when(amount < 0, -cents).otherwise(cents) / 100).cast(MONEY_TYPE)
