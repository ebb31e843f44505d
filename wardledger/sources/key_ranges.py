"""Data skipping for large tables, using a few ranges that cover a batch's keys."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from wardledger.operators.skew import is_large

NUM_KEY_BUCKETS = 2**14
MAX_RANGES = 128


@dataclass(frozen=True)
class KeyRanges:
    """Disjoint, inclusive integer ranges in ascending order."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, df: DataFrame, key_col: str) -> "KeyRanges":
        """Build ranges that cover all non-null keys and exclude the widest gaps between them.

        This keeps the ranges tight for a batch of new keys with a few late-arriving old ones.
        """
        bound_exprs = [F.min(key_col), F.max(key_col)]
        min_key, max_key = df.agg(*bound_exprs).first()
        if min_key is None:
            return cls(())
        bucket = expr(f"{key_col} DIV {(max_key - min_key) // NUM_KEY_BUCKETS + 1}")
        bucket_bounds = (
            df.filter(isnotnull(key_col)).groupBy(bucket).agg(*bound_exprs).collect()
        )
        gaps = [
            (lower[2], upper[1]) for lower, upper in pairwise(sorted(bucket_bounds))
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        )
        bounds = [
            min_key,
            *(bound for gap in widest_gaps if gap[1] - gap[0] > 1 for bound in gap),
            max_key,
        ]
        return cls(tuple(zip(bounds[::2], bounds[1::2])))

    def overlaps(self, min_key: int, max_key: int) -> bool:
        """Return whether any range overlaps the inclusive interval ``[min_key, max_key]``."""
        return any(start <= max_key and min_key <= end for start, end in self.ranges)

    def contains(self, key_col: str) -> Column:
        """Return a predicate matching keys in any range. Literal bounds let Parquet skip pages."""
        predicates = [
            f"({key_col} >= {start}L AND {key_col} <= {end}L)"
            for start, end in self.ranges
        ]
        return expr(" OR ".join(predicates) or "false")


def prune_by_key_ranges(df: DataFrame, batch_df: DataFrame, key_col: str) -> DataFrame:
    """Filter ``df``, if large, to a superset of the rows that match the batch on ``key_col``."""
    return (
        df.filter(KeyRanges.covering(batch_df, key_col).contains(key_col))
        if is_large(df)
        else df
    )
