"""Sort orders encoded as value expressions that sort ascending, nulls first.

Unlike ``Column.desc()`` and similar methods, these expressions can be packed into a struct, which
can then be compared with a range boundary, collected into an array or aggregated with ``min``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def ascending_nulls_last(column: str) -> list[Column]:
    """Return expressions that sort a column in ascending order, nulls last."""
    return [isnull(column), col(column)]


def descending_nulls_last(column: str) -> list[Column]:
    """Return expressions that sort a numeric column in descending order, nulls last."""
    # Plain negation would overflow for the minimum bigint value.
    return [isnull(column), F.expr(f"-1 - {column}")]


def sort_key(order_by: Sequence[Column]) -> Column:
    """Pack the sort expressions into a single comparable struct."""
    return struct(
        *(expr.alias(f"by_{position}") for position, expr in enumerate(order_by))
    )
