"""Tests that the incremental report stores and shuffles only the data its output can depend on."""

import pytest
from pyspark.sql.functions import isnotnull, spark_partition_id

from wardledger.operators import joins
from wardledger.plans.charges import select_charge_detail
from wardledger.plans.scope import open_coverage
from wardledger.session import session_settings
from wardledger.sources.batch_tables import GroupedTable
from wardledger.streaming.report import LiveReport


@pytest.fixture(scope="module")
def revised(spark, tmp_path_factory) -> GroupedTable:
    """Write two identical rows for each of 300 keys, then replace 100 keys and delete 50."""
    initial_df = spark.range(600).selectExpr("id % 300 AS key", "'first' AS text")
    table = GroupedTable(
        spark, str(tmp_path_factory.mktemp("revised")), initial_df.schema, "key"
    )
    table.replace(1, spark.range(300).toDF("key"), initial_df)
    updates_df = spark.range(100).selectExpr("id AS key", "'second' AS text")
    table.replace(2, spark.range(150).toDF("key"), updates_df)
    return table


def test_valid_rows_of_a_large_table_are_read_without_a_shuffle(
    spark, revised, at_scale
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        partition_ids = revised.read().select(spark_partition_id()).collect()
    assert len(set(partition_ids)) > 1


@pytest.mark.parametrize("filter_words", [1, 16, joins.FILTER_WORDS])
def test_saturated_filter_does_not_change_results(
    revised, at_scale, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    expected = [(key, "second") for key in range(100)]
    expected += 2 * [(key, "first") for key in range(150, 300)]
    assert sorted(map(tuple, revised.read().collect())) == sorted(expected)


def test_transform_drops_out_of_scope_details(spark, messy):
    job = LiveReport(spark, messy)
    coverage = open_coverage(spark, messy)
    transformed_df = job.transform(*(job.warehouse[name] for name in job.feed_tables))
    assert (
        transformed_df.filter("feed = 'billing_transactions'").count()
        == select_charge_detail(coverage).count()
    )
    raw_updates_df = job.warehouse["visit_updates"]
    updates_df = transformed_df.filter("feed = 'visit_updates'")
    in_window_df = coverage.within_window(raw_updates_df, "date_key")
    has_details = isnotnull("encounter_id")
    assert updates_df.count() == raw_updates_df.count()
    assert (
        updates_df.filter(has_details).count()
        == in_window_df.filter(has_details).count()
    )
