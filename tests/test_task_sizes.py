"""Tests that the data volume per task stays bounded as the ledger grows."""

import re

import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, get_planned_shuffles, tuples
from wardledger.analytics.accounts import account_billing_summary
from wardledger.extracts import lookups, tables, totals
from wardledger.functions.measures import money_sum
from wardledger.models import collections
from wardledger.operators import aggregates, skew
from wardledger.operators.joins import lookup
from wardledger.operators.sizing import estimate_size_bytes
from wardledger.plans.charges import (
    GROUP_KEYS,
    charge_detail,
    charge_summary,
    ranked_accounts,
)
from wardledger.plans.scope import open_coverage
from wardledger.session import session_settings
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import open_warehouse

DEFAULT_SKEW_CONF = {skew.HOT_GROUP_ROWS_SETTING: str(skew.DEFAULT_HOT_GROUP_ROWS)}


def has_fixed_partition_count(df, key: str) -> bool:
    """Check that the first shuffle on the key has a partition count that AQE will not coalesce."""
    return "REPARTITION_BY_NUM" in next(
        spec for _, spec in get_planned_shuffles(df) if key in spec
    )


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle, ordered from the scans up the plan."""
    return [
        int(re.search(r"(\d+)\), [A-Z_]+,", spec)[1])
        for _, spec in get_planned_shuffles(df)
    ]


def capture_first_stage(monkeypatch, module, run_query):
    staged_dfs = []
    monkeypatch.setattr(
        module, "stage", lambda *args: staged_dfs.append(args[0]) or stage(*args)
    )
    run_query()
    return staged_dfs[0]


@pytest.fixture
def ledger_tasks(spark, messy, at_scale, monkeypatch) -> int:
    """Lower the bytes per task so the ledger exceeds default parallelism; return the task count."""
    num_tasks = spark.sparkContext.defaultParallelism + 20
    size_bytes = estimate_size_bytes(
        open_warehouse(spark, messy)["billing_transactions"]
    )
    monkeypatch.setattr(skew, "STORED_BYTES_PER_TASK", size_bytes // num_tasks)
    return num_tasks


def test_repartition_scales_with_table_size_and_splits_hot_key(
    spark, at_scale, tmp_path, monkeypatch
):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 1, -id) AS key")
    df.write.mode("overwrite").parquet(str(tmp_path))
    table_df = spark.read.parquet(str(tmp_path))
    num_tasks = spark.sparkContext.defaultParallelism + 20
    monkeypatch.setattr(
        skew, "STORED_BYTES_PER_TASK", estimate_size_bytes(table_df) // num_tasks
    )
    partition_ids_df = skew.repartition_if_large(table_df, "key").selectExpr(
        "spark_partition_id() AS task"
    )
    sizes = [size for _, size in partition_ids_df.groupBy("task").count().collect()]
    assert sum(sizes) == 30_000 and len(sizes) >= num_tasks and max(sizes) < 3_000


def test_charge_detail_netting_has_fixed_partition_count(spark, messy, at_scale):
    assert has_fixed_partition_count(charge_detail(spark, messy), "service_date_key")


def test_large_encounter_table_keys_are_not_broadcast(spark, messy):
    size_bytes = estimate_size_bytes(open_warehouse(spark, messy)["encounters"])
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(size_bytes - 1)}
    ):
        shuffle_keys = [
            columns for columns, _ in get_planned_shuffles(charge_detail(spark, messy))
        ]
    assert ["encounter_key"] in shuffle_keys


def test_charge_summary_netting_has_fixed_partition_count(spark, messy, at_scale):
    assert has_fixed_partition_count(charge_summary(spark, messy), "service_date_key")


def test_staged_detail_netting_has_fixed_partition_count(
    spark, messy, at_scale, monkeypatch
):
    detail_df = capture_first_stage(
        monkeypatch, tables, lambda: tables.staged_charge_totals(spark, messy)
    )
    assert has_fixed_partition_count(detail_df, "service_date_key")


def test_account_totals_netting_has_fixed_partition_count(spark, messy, at_scale):
    assert has_fixed_partition_count(
        totals.account_window_totals(spark, messy), "service_date_key"
    )


def test_ranked_detail_netting_has_fixed_partition_count(
    spark, messy, at_scale, monkeypatch
):
    query = lookups.detail_with_primary_account
    detail_df = capture_first_stage(monkeypatch, lookups, lambda: query(spark, messy))
    assert has_fixed_partition_count(detail_df, "service_date_key")


def test_billing_summary_deduplication_has_fixed_partition_count(
    spark, messy, at_scale
):
    assert has_fixed_partition_count(
        account_billing_summary(spark, messy), "transaction_key"
    )


def test_forecast_deduplication_has_fixed_partition_count(
    spark, messy, at_scale, monkeypatch
):
    query = collections.collections_forecast
    accounts_df = capture_first_stage(
        monkeypatch, collections, lambda: query(spark, messy)
    )
    assert has_fixed_partition_count(accounts_df, "transaction_key")


def test_summary_encounter_join_partitions_scale_with_ledger(
    spark, messy, ledger_tasks
):
    assert charge_summary(spark, messy).rdd.getNumPartitions() >= ledger_tasks


def test_encounter_keys_are_repartitioned_before_aggregation(spark, messy, at_scale):
    shuffles = get_planned_shuffles(charge_summary(spark, messy))
    [encounter_shuffle] = [
        spec
        for columns, spec in shuffles
        if set(columns) <= {"encounter_key", skew.SALT_COLUMN}
    ]
    assert "REPARTITION_BY_NUM" in encounter_shuffle


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("known_skew", [None, skew.NO_SKEW], ids=["sliced", "whole"])
def test_repartitioned_lookup_matches_plain_join(spark, at_scale, how, known_skew):
    facts_df = spark.range(600).selectExpr(
        "nullif(if(id % 3 = 0, 1, id % 200), 7) AS key", "id"
    )
    lookup_df = spark.range(150).selectExpr(
        "nullif(id % 100, 9) AS key", "id AS partner"
    )
    actual_df = lookup(facts_df, lookup_df, "key", how, known_skew, tasks=23)
    assert actual_df.rdd.getNumPartitions() == 23
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, facts_df.join(lookup_df, "key", how).collect())
    )


def test_staged_detail_write_partitions_scale_with_ledger(
    spark, messy, ledger_tasks, monkeypatch
):
    detail_df = capture_first_stage(
        monkeypatch, tables, lambda: tables.staged_charge_totals(spark, messy)
    )
    assert detail_df.rdd.getNumPartitions() >= ledger_tasks


def test_accounts_are_aggregated_before_partitions_can_be_coalesced(
    spark, messy, ledger_tasks
):
    with session_settings(spark, DEFAULT_SKEW_CONF):
        *detail_partition_counts, _ = get_shuffle_partition_counts(
            totals.account_window_totals(spark, messy)
        )
    assert min(detail_partition_counts) >= ledger_tasks


def test_account_ranking_has_fixed_partition_count(spark, messy, at_scale):
    with session_settings(spark, DEFAULT_SKEW_CONF):
        assert has_fixed_partition_count(
            ranked_accounts(spark, messy), "billing_system"
        )


def test_primary_account_join_partitions_scale_with_detail(
    spark, messy, ledger_tasks, monkeypatch
):
    with session_settings(spark, DEFAULT_SKEW_CONF):
        detail_df = stage(charge_detail(spark, messy), "charge-detail")
        monkeypatch.setattr(lookups, "stage", lambda *_: detail_df)
        monkeypatch.setattr(
            skew,
            "STORED_BYTES_PER_TASK",
            estimate_size_bytes(detail_df) // ledger_tasks,
        )
        assert (
            min(
                get_shuffle_partition_counts(
                    lookups.detail_with_primary_account(spark, messy)
                )
            )
            >= ledger_tasks
        )


def test_staged_detail_salts_hot_charge_group_and_keeps_partition_count(
    spark, messy, ledger_tasks, monkeypatch
):
    warehouse = open_warehouse(spark, messy)
    hot_group = dict.fromkeys(GROUP_KEYS, 1) | {
        "service_date_key": open_coverage(spark, messy).window.first
    }
    ledger_df = warehouse["billing_transactions"].withColumns(
        {
            key: expr(f"if(transaction_key % 2 = 0, {value}, {key})")
            for key, value in hot_group.items()
        }
    )
    skewed_warehouse = warehouse.with_tables(billing_transactions=ledger_df)
    detail_df = capture_first_stage(
        monkeypatch,
        tables,
        lambda: tables.staged_charge_totals(spark, skewed_warehouse),
    )
    netting_shuffles = [
        spec
        for _, spec in get_planned_shuffles(detail_df)
        if "service_date_key" in spec
    ]
    assert [skew.SALT_COLUMN in spec for spec in netting_shuffles] == [True, False]
    assert min(get_shuffle_partition_counts(detail_df)) >= ledger_tasks


@pytest.mark.parametrize("dealt_by", [(), "key"], ids=["all keys", "one key"])
@pytest.mark.parametrize("known_skew", [None, skew.NO_SKEW], ids=["sliced", "whole"])
def test_repartitioned_sum_by_matches_plain_group_by(
    spark, at_scale, known_skew, dealt_by
):
    df = spark.range(600).selectExpr(
        "nullif(if(id % 3 = 0, 1, id % 200), 7) AS key",
        "nullif(id % 4, 2) AS part",
        "cast(if(id % 4 = 1, NULL, id % 5 / 4) AS decimal(18,2)) AS amount",
    )
    keys = ["key", "part"]
    sums = [money_sum().alias("amount")]
    actual_df = aggregates.sum_by(df, keys, sums, known_skew, dealt_by)
    expected_df = df.groupBy(keys).agg(*sums)
    assert len(get_planned_shuffles(actual_df)) == (2 if known_skew is None else 1)
    assert actual_df.schema == expected_df.schema
    assert_same_rows(tuples(actual_df), tuples(expected_df))


@pytest.mark.parametrize("settings", [{}, DEFAULT_SKEW_CONF], ids=["sliced", "whole"])
def test_account_totals_output_partitions_scale_with_ledger(
    spark, messy, ledger_tasks, settings
):
    with session_settings(spark, settings):
        accounts_df = totals.account_window_totals(spark, messy)
        account_shuffle = next(
            spec
            for _, spec in get_planned_shuffles(accounts_df)
            if "(billing_system" in spec
        )
        assert accounts_df.rdd.getNumPartitions() >= ledger_tasks
    assert (skew.SALT_COLUMN in account_shuffle) == (settings != DEFAULT_SKEW_CONF)
