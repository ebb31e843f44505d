"""Skew-aware window operators that spread each hot group across multiple tasks.

Without hot groups, each operator is a standard Spark window. With them, the window runs per salt
bucket, and a small table with one row per bucket supplies the values from the other buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from wardledger.functions.measures import or_zero
from wardledger.functions.ordering import sort_key
from wardledger.operators.skew import (
    SALT_COLUMN,
    HotGroups,
    Keys,
    SkewHint,
    resolve_hot_groups,
    as_key_list,
)
from wardledger.operators.unions import union_by_name

SAMPLED_ROWS_PER_BOUNDARY = 16

_GROUP_COLUMN = "_group"
_SORT_KEY_COLUMN = "_place"
_CARRY_COLUMN = "_carried"


def with_group_totals(
    df: DataFrame, keys: Keys, totals: Mapping[str, Column], skew: SkewHint = None
) -> DataFrame:
    """Add group-level aggregates to every row. Null is treated as a regular key value."""
    hot_groups = resolve_hot_groups(df, keys, skew)
    return with_salted_group_totals(
        hot_groups.scatter(df), keys, totals, hot_groups, df
    ).drop(SALT_COLUMN)


def with_salted_group_totals(
    salted_df: DataFrame,
    keys: Keys,
    totals: Mapping[str, Column],
    hot_groups: HotGroups,
    hot_source_df: DataFrame,
) -> DataFrame:
    """Add group-level aggregates to already salted rows, preserving their partitioning.

    A non-hot group has a single salt bucket, so a window computes its totals. Hot group totals are
    aggregated from ``hot_source_df``, which may be any cheaper table that gives the same totals.
    They are safe to broadcast: there is one row per group, and at most ``MAX_HOT_GROUPS`` groups.
    """
    keys = as_key_list(keys)
    bucket_window = Window.partitionBy(*keys, SALT_COLUMN)
    df = salted_df.withColumns(
        {name: total.over(bucket_window) for name, total in totals.items()}
    )
    if not hot_groups:
        return df
    hot_totals_df = (
        hot_source_df.filter(hot_groups.contains())
        .groupBy(*keys)
        .agg(
            struct([total.alias(name) for name, total in totals.items()]).alias(
                _CARRY_COLUMN
            )
        )
    )
    hot_totals = col(_CARRY_COLUMN)
    merged_totals = {
        name: when(hot_totals.isNull(), col(name)).otherwise(hot_totals[name])
        for name in totals
    }
    return (
        _join_carry_values(df, hot_totals_df, keys)
        .withColumns(merged_totals)
        .drop(_CARRY_COLUMN)
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function split into four steps so it can be computed per bucket and combined."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def rank() -> WindowMeasure:
    """Return a 1-based rank measure, equivalent to ``row_number`` when the order has no ties."""
    return WindowMeasure(
        lambda window: F.rank().over(window).cast("long"),
        count("*"),
        _sum_preceding,
        _add_carry,
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return an inclusive running sum measure, treating nulls as 0. The order must have no ties."""
    total = F.sum(or_zero(value))
    return WindowMeasure(
        lambda window: total.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        total,
        _sum_preceding,
        _add_carry,
    )


def lag_value(value: Column) -> WindowMeasure:
    """Return a measure for the previous row's value.

    The value must not be null and the order must have no ties.
    """
    return WindowMeasure(
        lambda window: lag(value).over(window),
        max_by(value, _SORT_KEY_COLUMN),
        lambda last_value, window: lag(last_value).over(window),
        coalesce,
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure that sums ``value`` over the row's entire group."""

    def sum_over_partition(part: Column, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return F.sum(part).over(frame)

    return WindowMeasure(
        lambda window: sum_over_partition(value, window),
        F.sum(value),
        sum_over_partition,
        lambda own, group_total: coalesce(group_total, own),
    )


def with_window_measures(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column],
    measures: Mapping[str, WindowMeasure],
    skew: SkewHint = None,
    once_per: Keys = (),
) -> DataFrame:
    """Add window measures, such as ranks and running sums, within each group.

    Null is treated as a regular key value. ``order_by`` takes plain value expressions, which are
    sorted ascending (see ``functions.ordering``). Hot groups are range-partitioned on that order
    so that their sort is spread across many tasks.

    If the input can contain exact duplicates, ``once_per`` names the columns that identify a row.
    Deduplication then reuses the window's sort, which saves a shuffle.
    """
    keys = as_key_list(keys)
    dedup_keys = as_key_list(once_per)
    hot_groups = resolve_hot_groups(df, keys, skew)
    if not hot_groups:
        return _apply_window_measures(df, keys, order_by, measures, dedup_keys)

    keyed_df = df.withColumn(_SORT_KEY_COLUMN, sort_key(order_by))
    search_steps = (2 * max(hot_groups.slices.values())).bit_length()
    hot_df = keyed_df.filter(hot_groups.contains())
    boundaries_df = _sample_range_boundaries(hot_df, hot_groups, 2**search_steps - 1)
    hot_df = _assign_range_buckets(
        hot_df.distinct() if dedup_keys else hot_df,
        hot_groups,
        boundaries_df,
        search_steps,
    )

    cross_bucket_window = Window.partitionBy(*keys).orderBy(SALT_COLUMN)
    carry_columns = [
        measure.across_slices(col(name), cross_bucket_window).alias(name)
        for name, measure in measures.items()
    ]
    carry_df = (
        hot_df.groupBy(*keys, SALT_COLUMN)
        .agg(*(measure.slice_summary.alias(name) for name, measure in measures.items()))
        .withColumn(_CARRY_COLUMN, struct(carry_columns))
    )
    # All rows in an odd-numbered bucket share one sort key, so they can be split arbitrarily.
    tie_salt = when(col(SALT_COLUMN) % 2 == 1, hot_groups.any_slice(df))
    bucketed_df = union_by_name(
        [
            df.filter(~hot_groups.contains()),
            hot_df.drop(_SORT_KEY_COLUMN).withColumn("_part", tie_salt),
        ]
    )
    windowed_df = _apply_window_measures(
        bucketed_df, [*keys, SALT_COLUMN, "_part"], order_by, measures, dedup_keys
    )
    combined_measures = {
        name: m.combine(col(name), col(_CARRY_COLUMN)[name])
        for name, m in measures.items()
    }
    return (
        _join_carry_values(windowed_df, carry_df, [*keys, SALT_COLUMN])
        .withColumns(combined_measures)
        .select(*df.columns, *measures)
    )


def _apply_window_measures(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[Column],
    measures: Mapping[str, WindowMeasure],
    dedup_keys: list[str],
) -> DataFrame:
    """Optionally deduplicate, then compute the measures, using one shuffle and one sort.

    The sort expressions are projected as named columns so that both windows can share the sort.
    """
    sort_columns = {
        f"_order_{position}": sort_expr for position, sort_expr in enumerate(order_by)
    }
    df = df.withColumns(sort_columns)
    group_window = Window.partitionBy(*keys)
    if dedup_keys:
        row_key = struct(dedup_keys)
        is_duplicate = (
            lag(row_key)
            .over(group_window.orderBy(*sort_columns, *dedup_keys))
            .eqNullSafe(row_key)
        )
        df = df.withColumn("_is_copy", is_duplicate).filter("NOT _is_copy")
    window = group_window.orderBy(*sort_columns)
    windowed_df = df.withColumns(
        {name: m.within_slice(window) for name, m in measures.items()}
    )
    return windowed_df.drop("_is_copy", *sort_columns)


def _assign_range_buckets(
    df: DataFrame, hot_groups: HotGroups, boundaries_df: DataFrame, search_steps: int
) -> DataFrame:
    """Assign ordered bucket ids per hot group: odd on a boundary, even between boundaries."""
    df = df.join(
        broadcast(boundaries_df), hot_groups.fingerprint() == col(_GROUP_COLUMN), "left"
    )
    # Binary search for the number of boundaries below the sort key, unrolled to stay in codegen.
    df = df.withColumn("_below", lit(0))
    for stride in (2**step for step in reversed(range(search_steps))):
        is_above_boundary = f"get(_cuts, _below + {stride - 1}) < {_SORT_KEY_COLUMN}"
        df = df.withColumn(
            "_below", expr(f"_below + if({is_above_boundary}, {stride}, 0)")
        )
    bucket_id = expr(f"2 * _below + if(get(_cuts, _below) = {_SORT_KEY_COLUMN}, 1, 0)")
    return df.withColumn(SALT_COLUMN, bucket_id).drop(_GROUP_COLUMN, "_cuts", "_below")


def _sample_range_boundaries(
    df: DataFrame, hot_groups: HotGroups, max_boundaries: int
) -> DataFrame:
    """Sample evenly spaced sort keys per hot group, up to about ``MAX_SALT_BUCKETS`` in total.

    The boundaries are collected to the driver and returned as a static DataFrame, because every
    consumer must see the same sample.
    """
    sampled_keys = sort_array(collect_list(_SORT_KEY_COLUMN))
    boundary_keys = F.filter(
        sampled_keys, lambda _, index: (index + 1) % SAMPLED_ROWS_PER_BOUNDARY == 0
    )
    boundaries_df = (
        df.sample(min(1.0, SAMPLED_ROWS_PER_BOUNDARY / hot_groups.slice_rows), seed=0)
        .groupBy(hot_groups.fingerprint().alias(_GROUP_COLUMN))
        .agg(F.slice(boundary_keys, 1, max_boundaries).alias("_cuts"))
    )
    return df.sparkSession.createDataFrame(
        boundaries_df.toArrow(), boundaries_df.schema
    )


def _join_carry_values(
    df: DataFrame, carry_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Broadcast join the small per-group or per-bucket table, using a struct key for null safety."""
    lookup_df = carry_df.select(struct(*keys).alias(_GROUP_COLUMN), _CARRY_COLUMN)
    return df.join(
        broadcast(lookup_df), struct(*keys) == col(_GROUP_COLUMN), "left"
    ).drop(_GROUP_COLUMN)


def _sum_preceding(part: Column, window: WindowSpec) -> Column:
    return F.sum(part).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _add_carry(own: Column, earlier: Column) -> Column:
    return own + or_zero(earlier)
