"""Date-to-key lookups on the date dimension. Keys are always looked up, never parsed."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc

from wardledger.operators.sizing import broadcast_if_small


class AmbiguousDayError(ValueError):
    """Raised when the date dimension has multiple rows for a range's start or end date."""


@dataclass(frozen=True)
class DateKeyRange:
    """An inclusive range of date keys. The range is empty if either bound is ``None``."""

    first: int | None
    last: int | None

    def contains(self, column: str) -> Column:
        """Return a range predicate on a date key column. Literal bounds allow scan pruning."""
        if self.first is None or self.last is None:
            return lit(False)
        return expr(f"{column} >= {self.first} AND {column} <= {self.last}")


def get_date_key_ranges(
    dates_df: DataFrame, date_ranges: list[tuple[date, date]]
) -> list[DateKeyRange]:
    """Return the key range for each (start, end) date pair, scanning the date dimension once."""
    boundary_dates = sorted({day for date_range in date_ranges for day in date_range})
    if not boundary_dates:
        return []
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in boundary_dates)
    # Collecting one extra row is enough to detect a date with multiple keys.
    rows = (
        dates_df.filter(f"date_value IN ({date_literals})")
        .limit(len(boundary_dates) + 1)
        .collect()
    )
    key_by_date: dict[date, int] = {}
    for row in rows:
        if row.date_value in key_by_date:
            raise AmbiguousDayError(
                f"the calendar has several rows for {row.date_value}"
            )
        key_by_date[row.date_value] = row.date_key
    return [
        DateKeyRange(key_by_date.get(start), key_by_date.get(end))
        for start, end in date_ranges
    ]


def get_date_key_range(
    dates_df: DataFrame, start_date: date, end_date: date
) -> DateKeyRange:
    """Return the inclusive key range from ``start_date`` to ``end_date``."""
    return get_date_key_ranges(dates_df, [(start_date, end_date)])[0]


def get_month_key_ranges(dates_df: DataFrame) -> dict[date, DateKeyRange]:
    """Return the key range for each month in the date dimension, keyed by month start date."""
    by_month = dates_df.groupBy(trunc("date_value", "month"))
    month_bounds = sorted(
        by_month.agg(F.min("date_value"), F.max("date_value")).collect()
    )
    key_ranges = get_date_key_ranges(
        dates_df, [(start, end) for _, start, end in month_bounds]
    )
    return {row[0]: key_range for row, key_range in zip(month_bounds, key_ranges)}


def with_calendar_date(
    df: DataFrame, dates_df: DataFrame, key_col: str, date_col: str, how: str = "inner"
) -> DataFrame:
    """Add ``date_col`` by looking up the key in ``key_col``. An inner join drops unmatched keys."""
    lookup_df = dates_df.select(
        col("date_key").alias(key_col), col("date_value").alias(date_col)
    )
    return df.join(broadcast_if_small(lookup_df), key_col, how)
