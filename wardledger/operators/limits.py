"""Deterministic row limits and sampling."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    length,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from wardledger.operators.unions import union_by_name
from wardledger.sources.folders import stage


def limit_distinct(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` distinct rows. Only exact duplicates may tie under ``order_by``.

    The limit is applied within each input partition before the shuffle.
    """
    rank = dense_rank().over(Window.partitionBy("_origin").orderBy(*order_by))
    ranked = df.withColumn("_origin", spark_partition_id()).withColumn("_place", rank)
    top_rows = ranked.filter(col("_place") <= n).select(df.columns)
    return top_rows.distinct().orderBy(*order_by).limit(n)


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows uniformly from the whole table by hashing ``key``.

    The table is first downsampled to a few times that size, so the single task that applies the
    final limit does not receive ``max_rows`` rows from every partition.
    """
    key_hash = xxhash64(key)
    stride = max(df.count() // (2 * max_rows), 1)
    return df.filter(pmod(key_hash, stride) == 0).orderBy(key_hash).limit(max_rows)


def limit_rows_per_tag(df: DataFrame, tag_col: str, max_rows: int) -> DataFrame:
    """Keep up to ``max_rows`` rows per value of the low-cardinality column ``tag_col``.

    The result is independent of input order. A sorted limit would send ``max_rows`` rows from every
    partition to one task. Instead, rows are hashed by content into 64 tiers, each about twice the
    size of the previous one. The smallest tiers are kept in full, and only the tier that crosses
    the limit is sorted.
    """
    tier = length(F.bin(xxhash64(*df.columns)))
    tiered = stage(df.withColumn("row_tier", tier), "row-tiers")
    tier_counts = (
        tiered.groupBy(tag_col, "row_tier")
        .count()
        .orderBy(tag_col, "row_tier")
        .collect()
    )

    in_full_tier, partial_tiers = lit(False), []
    for tag, tiers in groupby(tier_counts, key=lambda row: row[0]):
        tag_filter = col(tag_col).eqNullSafe(tag)
        remaining = max_rows
        for _, tier_id, row_count in tiers:
            if row_count > remaining:
                last_tier = tiered.filter(tag_filter & (col("row_tier") == tier_id))
                partial_tiers.append(last_tier.orderBy(df.columns).limit(remaining))
                tag_filter &= col("row_tier") < tier_id
                break
            remaining -= row_count
        in_full_tier |= tag_filter
    return union_by_name([tiered.filter(in_full_tier), *partial_tiers]).drop("row_tier")
