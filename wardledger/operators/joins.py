"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    when,
)

from wardledger.operators.sizing import fits_broadcast
from wardledger.operators.skew import (
    SALT_COLUMN,
    Keys,
    SkewHint,
    SkewProfile,
    resolve_hot_groups,
    as_key_list,
)
from wardledger.operators.unions import union_by_name

# Bloom filter size in 64-bit words, one per row. False positives stay low up to about 10M keys.
FILTER_WORDS = 2**20


def lookup(
    facts: DataFrame,
    other: DataFrame,
    on: Keys,
    how: str = "inner",
    skew: SkewHint = None,
    may_broadcast: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed fact table to a lookup table with few rows per key.

    Equivalent to ``facts.join(other, on, how)`` for ``inner``, ``left``, ``left_semi`` and
    ``left_anti``. ``other`` is broadcast if its estimated size allows. Otherwise both sides are
    shuffled, with hot keys salted in ``facts`` and their matching rows replicated in ``other``. Hot
    keys are identified by hash, so join key types must match regardless of table size.

    ``may_broadcast=False`` forces a shuffle join, whatever Spark's size estimate for ``other``.
    ``tasks`` sets the minimum partition count of a shuffle join, which Spark will not coalesce.
    """
    keys = as_key_list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    _require_same_types(facts, other, keys)
    if may_broadcast and fits_broadcast(other):
        return facts.join(broadcast(other), keys, how)
    keys_only = how in ("left_semi", "left_anti")
    if keys_only:
        other = other.select(keys) if tasks else other.select(keys).distinct()
    hot_groups = resolve_hot_groups(facts, keys, skew)
    other = hot_groups.replicate(other) if hot_groups else other
    if tasks:
        # Spark co-partitions the facts to match. Deduplicate after repartitioning, since a scan
        # task would otherwise have to hold all the keys from its files in memory.
        other = other.repartition(
            tasks, *([*keys, SALT_COLUMN] if hot_groups else keys)
        )
        other = other.distinct() if keys_only else other
    other = other if may_broadcast else other.hint("merge")
    if not hot_groups:
        return facts.join(other, keys, how)
    return (
        hot_groups.scatter(facts)
        .join(other, [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def sparse_lookup(
    facts: DataFrame, other: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` on wide facts with a low match rate. Definite non-matches skip the shuffle."""
    if fits_broadcast(other):
        return lookup(facts, other, on, how)
    candidates, unmatched = split_join_candidates(facts, other, on)
    joined = lookup(candidates, other, on, how, SkewProfile(facts, on))
    return (
        union_by_name([joined, unmatched]) if how in ("left", "left_anti") else joined
    )


def split_join_candidates(
    facts: DataFrame, other: DataFrame, on: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split facts into possible matches and definite non-matches without shuffling them.

    This avoids shuffling wide rows for a join that few of them match. The keys of ``other`` are
    broadcast as a Bloom filter of at most ``FILTER_WORDS`` rows. Beyond that size, more keys only
    raise the false positive rate. Join key types must match.
    """
    keys = as_key_list(on)
    _require_same_types(facts, other, keys)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({key_hash}, {FILTER_WORDS})")
    bitmask = expr(
        " | ".join(
            f"1L << int({key_hash} >>> {shift} & 63)" for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = facts.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        joined.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def with_key_exists_flag(
    facts: DataFrame,
    key: str,
    reference_keys: DataFrame,
    flag_col: str,
    skew: SkewHint = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether ``key`` is in the single-column ``reference_keys``.

    No rows are dropped or duplicated, and null keys are always flagged false.
    """
    flagged_keys = reference_keys.toDF(key).distinct().withColumn(flag_col, lit(True))
    return lookup(facts, flagged_keys, key, "left", skew).withColumn(
        flag_col, isnotnull(flag_col)
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    day: str,
    value_cols: Sequence[str],
    look_ahead: bool = False,
) -> DataFrame:
    """Add to each row the ``value_cols`` of the latest event for its key on or before its day.

    With ``look_ahead``, use the earliest event on a strictly later day. The values are null if no
    event matches or the key or day is null. Both inputs must have at most one row per key and day,
    which bounds each window partition by the date range, even for hot keys.
    """
    has_key_and_day = isnotnull(key) & isnotnull(day)
    valid_events = events.filter(has_key_and_day).select(
        key, day, struct(*value_cols).alias("_event")
    )
    is_left_row = isnull("_event")
    order_by = (
        [desc(day), is_left_row.desc()] if look_ahead else [asc(day), is_left_row.asc()]
    )
    window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.unionByName(valid_events, allowMissingColumns=True)
        .withColumn(
            "_found",
            when(has_key_and_day, last("_event", ignorenulls=True).over(window)),
        )
        .filter(is_left_row)
        .select(*df.columns, "_found.*")
    )


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            type_names = f"{left_types[key]} and {right_types[key]}"
            raise TypeError(
                f"keys must have the same types on both sides, but {key} is {type_names}"
            )
