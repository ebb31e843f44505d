"""Test the generic operators against native Spark or pure Python, with and without data skew."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.messy import EDGE_CASE_TEXTS
from tests.support import LARGE_SCALE_CONF, assert_same_rows, create_df, tuples
from wardledger.functions.ordering import descending_nulls_last, ascending_nulls_last
from wardledger.functions.text import fold_case
from wardledger.operators import joins
from wardledger.operators.aggregates import top_row_per_group
from wardledger.operators.joins import as_of_join, with_key_exists_flag, lookup
from wardledger.operators.limits import limit_rows_per_tag
from wardledger.operators.quantiles import histogram_quantiles
from wardledger.operators.skew import HOT_GROUP_ROWS_SETTING, SALT_COLUMN, SkewProfile
from wardledger.operators.windows import (
    group_sum,
    with_window_measures,
    lag_value,
    rank,
    running_sum,
    with_group_totals,
)
from wardledger.rules import Rules
from wardledger.session import session_settings


@pytest.fixture(scope="module")
def facts(spark):
    """Return skewed data: keys 1 and null each have a third of the rows; half the values tie."""
    rng = random.Random(0)
    values = [7, 7, 7, None, "any", "any"]
    rows = [
        (n, rng.choice([1, None, rng.randint(2, 300)]), rng.choice(values))
        for n in range(3_000)
    ]
    rows = [(n, key, rng.randint(-500, 500) if v == "any" else v) for n, key, v in rows]
    return create_df(spark, "id long, key long, value long", rows).repartition(4, "id")


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        partition
        for *_, partition in tuples(df.withColumn("task", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def many_tasks(spark, at_scale):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(
        spark, {**no_coalesce_conf, "spark.sql.shuffle.partitions": "16"}
    ):
        yield


def test_skew_profile_detects_only_hot_keys(facts, at_scale):
    hot_groups = SkewProfile(facts, "id", "key").hot(["value", "key"])
    assert {row.key for row in facts.filter(hot_groups.contains()).collect()} == {
        1,
        None,
    }
    assert not SkewProfile(facts, "id", "key").hot("id")


def test_hot_key_threshold_is_relative_to_partition_size(spark, at_scale):
    uniform_df = spark.range(10_000).selectExpr("id % 100 AS key")
    assert not SkewProfile(uniform_df, "key").hot("key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        assert len(SkewProfile(uniform_df, "key").hot("key").slices) == 100


def test_skew_profile_skips_sampling_for_small_input(spark, facts):
    with session_settings(spark, {HOT_GROUP_ROWS_SETTING: "40"}):
        assert not SkewProfile(facts, "key").hot("key")


def test_salting_distributes_duplicate_rows_deterministically(spark, at_scale):
    duplicates_df = spark.range(0, 4_000, 1, 16).select(
        lit(1).cast("long").alias("key")
    )
    salted_df = SkewProfile(duplicates_df, "key").hot("key").scatter(duplicates_df)
    salt_counts = Counter(row[SALT_COLUMN] for row in salted_df.collect())
    assert len(salt_counts) > 8
    assert salt_counts == Counter(
        row[SALT_COLUMN] for row in salted_df.select("*").collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup, joins.sparse_lookup])
def test_salted_lookup_matches_native_join(spark, facts, many_tasks, join, how):
    lookup_df = create_df(
        spark, "key long, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    joined_df = join(facts, lookup_df, "key", how)
    assert_same_rows(tuples(joined_df), tuples(facts.join(lookup_df, "key", how)))
    assert largest_partition_share(joined_df) < 0.2


def test_partitioning_is_deterministic_after_shuffle_output_loss(
    spark, facts, many_tasks
):
    lookup_df = create_df(spark, "key long, name string", [(1, "a"), (2, "b")])
    totals_df = with_group_totals(
        lookup(facts, lookup_df, "key", "left"), "value", {"n": count("*")}
    )
    with_partition_df = totals_df.withColumn("task", spark_partition_id())
    expected = with_partition_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(with_partition_df.collect(), expected)


@pytest.mark.parametrize("words, most_let_through", [(2**20, 510), (4, 20_001)])
def test_bloom_filter_has_no_false_negatives_even_if_saturated(
    spark, monkeypatch, words, most_let_through
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(-1, 20_000).selectExpr("nullif(id, -1) AS key")
    keys_df = spark.range(0, 20_000, 40).toDF("key")
    candidates, unmatched = map(tuples, joins.split_join_candidates(df, keys_df, "key"))
    assert (
        set(tuples(keys_df)) <= set(candidates) and len(candidates) <= most_let_through
    )
    assert_same_rows([*candidates, *unmatched], tuples(df))


def test_lookup_rejects_mismatched_join_key_types_even_on_small_input(spark, facts):
    with pytest.raises(TypeError, match="same types"):
        lookup(facts, create_df(spark, "key int", [(1,)]), "key")


def test_key_exists_flag_does_not_drop_or_duplicate_rows(spark, facts, at_scale):
    keys_df = create_df(spark, "other long", [(1,), (1,), (None,)])
    flagged_df = with_key_exists_flag(facts, "key", keys_df, "is_known").select(
        "id", "is_known"
    )
    assert_same_rows(tuples(flagged_df), [(n, key == 1) for n, key, _ in tuples(facts)])


def test_skew_aware_group_totals_match_native_window(facts, many_tasks):
    aggregates = {"rows": count("*"), "total": F.sum("value"), "first": F.min("id")}
    window = Window.partitionBy("key")
    native_df = facts.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    actual_df = with_group_totals(facts, "key", aggregates)
    assert_same_rows(tuples(actual_df), tuples(native_df))
    assert (
        largest_partition_share(actual_df)
        < 0.15
        < 0.3
        < largest_partition_share(native_df)
    )


def test_skew_aware_rank_matches_native_window_with_many_ties(facts, many_tasks):
    order_by = descending_nulls_last("value")
    native_df = facts.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(*order_by))
    )
    actual_df = with_window_measures(facts, "key", order_by, {"rank": rank()})
    assert_same_rows(tuples(actual_df), tuples(native_df))
    assert largest_partition_share(actual_df) < 0.15


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.none() | st.integers(-3, 3)),
        min_size=100,
        max_size=300,
    )
)
def test_skew_aware_window_measures_match_python_reference(spark, pairs):
    rows = [(n, key, value) for n, (key, value) in enumerate(pairs)]
    expected = []
    for key in {key for key, _ in pairs}:
        group = sorted(
            (r for r in rows if r[1] == key), key=lambda r: (r[2] is None, r[2], r[0])
        )
        values = [value or 0 for _, _, value in group]
        for i, row in enumerate(group):
            previous_id = group[i - 1][0] if i else None
            expected.append(
                (*row, i + 1, sum(values[: i + 1]), previous_id, len(group))
            )
    measures = {
        "number": rank(),
        "so_far": running_sum(col("value")),
        "before": lag_value(col("id")),
        "size": group_sum(lit(1)),
    }
    with session_settings(spark, LARGE_SCALE_CONF):
        df = create_df(spark, "id long, key long, value long", rows)
        actual_df = with_window_measures(
            df, "key", [*ascending_nulls_last("value"), col("id")], measures
        )
        assert_same_rows(tuples(actual_df), expected)


def test_top_row_per_group_handles_all_null_row(spark):
    rows = [(1, Decimal(5), 9), (1, Decimal(5), 3), (1, Decimal(5), None), (1, None, 1)]
    df = create_df(
        spark, "key long, amount decimal(38,2), account long", [*rows, (None,) * 3]
    )
    top_df = top_row_per_group(
        df, "key", [*descending_nulls_last("amount"), *ascending_nulls_last("account")]
    )
    assert_same_rows(tuples(top_df), [(1, 5, 3), (None, None, None)])


def test_histogram_quantiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.randint(-4, 9) for _ in range(size)) for size in range(1, 42)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    histogram_df = (
        create_df(spark, "key long, value long", rows).groupBy("key", "value").count()
    )
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    expected = [
        (size, *(values[ceil(size * quantile) - 1] for quantile in quantiles.values()))
        for size, values in groups.items()
    ]
    assert_same_rows(
        tuples(histogram_quantiles(histogram_df, "key", "value", "count", quantiles)),
        expected,
    )


@pytest.mark.parametrize(
    ("look_ahead", "found"),
    [
        (False, [None, "second", "second", None, "sixth"]),
        (True, ["second", None, None, "sixth", None]),
    ],
)
def test_as_of_join_matches_nearest_event_even_if_value_is_null(
    spark, look_ahead, found
):
    unmatched = [(1, None), (2, 3), (None, 3)]
    left_rows = [(1, 1), (1, 2), (1, 3), (1, 5), (1, 6), *unmatched]
    events = [
        (1, 2, "second"),
        (1, 4, None),
        (1, 6, "sixth"),
        (1, None, "x"),
        (None, 2, "y"),
    ]
    joined_df = as_of_join(
        create_df(spark, "key long, day long", left_rows),
        create_df(spark, "key long, day long, name string", events),
        "key",
        "day",
        ["name"],
        look_ahead,
    )
    expected_names = [*found, None, None, None]
    assert_same_rows(
        tuples(joined_df),
        [(*row, name) for row, name in zip(left_rows, expected_names)],
    )


def test_limit_rows_per_tag_is_exact_and_deterministic_with_duplicates(spark):
    rows = (
        [("many", n) for n in range(500)]
        + [("copies", 1)] * 90
        + [(None, 1), (None, None)]
    )
    limited = tuples(
        limit_rows_per_tag(create_df(spark, "tag string, n long", rows), "tag", 50)
    )
    assert Counter(tag for tag, _ in limited) == {"many": 50, "copies": 50, None: 2}
    assert not Counter(limited) - Counter(rows)
    reordered_df = create_df(spark, "tag string, n long", rows[::-1]).repartition(3)
    assert_same_rows(tuples(limit_rows_per_tag(reordered_df, "tag", 50)), limited)


def test_fold_case_changes_only_ascii_letters_and_trailing_spaces(spark):
    expected = {
        " ab  ": " AB",
        "straße é ": "STRAßE é",
        "a\t": "A\t",
        "  ": "",
        None: None,
    }
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(tuples(df.select("text", fold_case("text")))) == expected


def test_rules_match_any_text_literally(spark):
    literals = [
        *EDGE_CASE_TEXTS,
        "it's",
        "') OR ('a' = 'a",
        "${system:user.dir}",
        "100%_",
        "\\u0041",
    ]
    df = create_df(
        spark, "text string", [(text,) for text in [*literals, "A", "its", None]]
    )
    assert {
        row.text for row in df.filter(Rules().is_any("text", *literals)).collect()
    } == {*literals}
    assert df.filter(~Rules().is_any("text")).count() == len(literals) + 2
