"""Column expressions and aggregates for monetary amounts, counts and lists."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(38,2)"


def or_zero(value: Column | str) -> Column:
    """Coalesce null to 0."""
    return coalesce(value, lit(0))


def sum_where(column: str, condition: Column) -> Column:
    """Sum a column over rows matching the condition; null if they have no non-null values."""
    return F.sum(when(condition, col(column)))


def money_sum(column: str = "amount", where: Column | None = None) -> Column:
    """Sum a monetary column, ignoring nulls. Return null if there are no amounts to sum."""
    return (F.sum(column) if where is None else sum_where(column, where)).cast(
        MONEY_TYPE
    )


def money_sum_or_zero(column: str = "amount", where: Column | None = None) -> Column:
    """Sum a monetary column, ignoring nulls. Return 0 if there are no amounts to sum."""
    return or_zero(money_sum(column, where))


def add_money(*amounts: Column | str) -> Column:
    """Add monetary columns row-wise, treating nulls as 0."""
    return reduce(add, map(or_zero, amounts)).cast(MONEY_TYPE)


def nonzero_count(column: str = "amount") -> Column:
    """Count non-zero, non-null values. A charge and its reversal count as two."""
    return count_if(col(column) != 0)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def ordered_string_agg(
    value: Column, order_by: Sequence[Column], where: Column, separator: str = ", "
) -> Column:
    """Aggregate non-null values matching ``where`` into a delimited string, or null if none match.

    Values are sorted by ``order_by`` and then by code point. The list is collected in memory, so
    pre-aggregate the input to one row per list entry.
    """
    entry = struct(*order_by, value.alias("value"))
    entries = collect_list(when(where & isnotnull(value), entry))
    return when(size(entries) > 0, array_join(sort_array(entries)["value"], separator))
