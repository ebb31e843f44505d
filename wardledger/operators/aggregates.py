"""Aggregations that reduce rows before the shuffle to limit the cost of hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, struct

from wardledger.functions.ordering import sort_key
from wardledger.operators.skew import (
    SALT_COLUMN,
    Keys,
    SkewHint,
    resolve_hot_groups,
    as_key_list,
    repartition_if_large,
    task_count,
)


def deduplicate(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Return one row per ``key``, assuming that rows with the same key are exact duplicates.

    Selects ``key`` and ``columns``, or all columns if none are given.

    Each task deduplicates before the shuffle, so a heavily duplicated row causes no skew. Sorting
    by one key is cheaper here than ``distinct``, whose hash table would hold nearly every row.
    """
    projected = df.select(key, *columns) if columns else df
    return top_n_per_group(projected, key, [col(key)], 1, "_copy").drop("_copy")


def deduplicate_transactions(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by ``transaction_key``, in partitions sized for a downstream aggregation."""
    return deduplicate(
        repartition_if_large(ledger, "transaction_key"), "transaction_key", *columns
    )


def sum_by(
    df: DataFrame,
    keys: Keys,
    sum_exprs: Sequence[Column],
    skew: SkewHint = None,
    dealt_by: Keys = (),
) -> DataFrame:
    """Sum by high-cardinality keys, keeping partition size bounded as the table grows.

    Each of ``sum_exprs`` must be aliased to its input column, because hot groups are summed in two
    phases: within each salt bucket, then across buckets. Rows are partitioned by ``dealt_by``,
    which defaults to all keys. Unless a group is hot, a later aggregation on the partition keys
    needs no shuffle.
    """
    keys = as_key_list(keys)
    num_partitions = task_count(df)
    if not num_partitions:
        return df.groupBy(keys).agg(*sum_exprs)
    dealt_by = as_key_list(dealt_by) or keys
    hot_groups = resolve_hot_groups(df, dealt_by, skew)
    if not hot_groups:
        return df.repartition(num_partitions, *dealt_by).groupBy(keys).agg(*sum_exprs)
    salted_groups = (
        hot_groups.scatter(df)
        .repartition(num_partitions, *dealt_by, SALT_COLUMN)
        .groupBy(*keys, SALT_COLUMN)
    )
    return (
        salted_groups.agg(*sum_exprs)
        .repartition(num_partitions, *keys)
        .groupBy(keys)
        .agg(*sum_exprs)
    )


def top_row_per_group(
    df: DataFrame, keys: Keys, order_by: Sequence[Column], *aggs: Column
) -> DataFrame:
    """Return the first row of each group by ``order_by``, plus any group-level ``aggs``."""
    keys = as_key_list(keys)
    value_struct = struct([name for name in df.columns if name not in keys])
    grouped = df.groupBy(keys).agg(
        min_by(value_struct, sort_key(order_by)).alias("_first"), *aggs
    )
    return grouped.select(*keys, "_first.*", *grouped.columns[len(keys) + 1 :])


def top_n_per_group(
    df: DataFrame, keys: Keys, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark limits each group to ``n`` rows before the shuffle, as long as ``n`` does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    window = Window.partitionBy(*as_key_list(keys)).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)
